"""Randomised checks of the counting rules against the plain-Python version."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyloom.operators import summary

import brute_force

ANSWERS_SCHEMA = "dimension STRING, survey_year INT, response_id BIGINT, have_raw STRING, want_raw STRING"
ALIASES_SCHEMA = "dimension STRING, raw_name STRING, canonical_name STRING"

# Small vocabularies so that repeats, aliases and case variants collide often.
NAMES = ["Go", "go", "Rust", "C#", "C++", "Node.js", "Other(s):", "HTML", "CSS"]
PADDING = ["", " ", "\t", "\xa0", "　"]
ALIASES = {"a": {"HTML": "HTML/CSS", "CSS": "HTML/CSS", "Other(s):": "Other"}, "b": {"go": "Go"}}

token = st.builds(lambda p, n, q: p + n + q, st.sampled_from(PADDING), st.sampled_from(NAMES), st.sampled_from(PADDING))
answer = st.one_of(
    st.none(),
    st.sampled_from(["", " ", ";", "\t;\xa0"]),
    st.lists(st.one_of(token, st.just("")), min_size=1, max_size=5).map(";".join),
)
row = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([2020, 2021]), answer, answer)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_counts_match_python_and_ignore_row_order(spark, rows, seed):
    aliases = spark.createDataFrame([(d, r, c) for d, m in ALIASES.items() for r, c in m.items()], ALIASES_SCHEMA)
    expected = brute_force.summarize(rows, ALIASES)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    data = [(d, y, i, h, w) for i, (d, y, h, w) in enumerate(shuffled)]
    answers = spark.createDataFrame(data, ANSWERS_SCHEMA).repartition(1 + seed % 3)
    got = {tuple(r) for r in summary.build_summary(answers, aliases).collect()}
    assert got == expected
    by_join = {tuple(r) for r in summary.build_summary(answers, aliases, max_broadcast_aliases=0).collect()}
    assert by_join == expected
    for _, _, _, have, want, base in got:
        assert 0 <= have <= base and 0 <= want <= base and have + want >= 1


field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é中')), max_size=6)


def csv_bytes(rows: list[list[str]], crlf: bool) -> list[bytes]:
    """The physical lines of a CSV file written with minimal quoting."""
    import csv
    import io

    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n" if crlf else "\n").writerows(rows)
    text = out.getvalue()
    return [line.encode("utf-8") for line in text.split("\n")[:-1]]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    body=st.lists(st.lists(field, min_size=3, max_size=3), min_size=1, max_size=8),
    crlf=st.booleans(),
    block=st.integers(1, 4),
)
def test_records_match_python_csv_for_random_files(spark, body, crlf, block):
    from tallyloom.sources.exports import detect_file_encodings, export_records

    rows = [["h1", "h2", "h3"]] + body
    lines = csv_bytes(rows, crlf)
    frame = spark.createDataFrame(
        [("u/survey_results_2020.csv", i + 1, bytearray(b)) for i, b in enumerate(lines)], "source_file STRING, line_no BIGINT, line BINARY"
    )
    got = export_records(frame, detect_file_encodings(frame), block_lines=block).orderBy("record_no").collect()
    expected = body
    assert [r.cells for r in got] == expected
    assert all(r.headers == ["h1", "h2", "h3"] for r in got)
