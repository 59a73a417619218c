"""Export ingest against a plain-Python decoder and CSV reader."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyloom.plans import jobs
from tallyloom.sources import exports

import brute_force
from data_folder import data_root


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_encodings_match_python_codecs(spark, folder):
    expected = {name: brute_force.detect(data) for name, data in brute_force.export_files(folder).items()}
    got = {r.source_file: r.encoding for r in jobs.detect_file_encodings(spark, folder).collect()}
    assert got == expected


def test_encoding_override_replaces_detection(spark, small_folder):
    name = sorted(brute_force.export_files(small_folder))[-1]
    got = {r.source_file: r.encoding for r in jobs.detect_file_encodings(spark, small_folder, {name: "latin-1"}).collect()}
    assert got[name] == "latin-1"


def test_records_match_python_csv_reader(spark, folder):
    expected = sorted(brute_force.parsed_records(folder), key=repr)
    got = sorted((tuple(r) for r in jobs.parse_export_records(spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_inferred_types_match(spark, folder):
    expected = brute_force.inferred_types(brute_force.parsed_records(folder))
    got = {(r.survey_year, r.header): r.inferred_type for r in jobs.infer_column_types(spark, folder).collect()}
    assert got == expected


def test_ingest_report_and_year_tables(spark, folder):
    records = brute_force.parsed_records(folder)
    files, recs, headers = defaultdict(set), defaultdict(set), defaultdict(set)
    for name, year, record_no, header, _ in records:
        files[year].add(name)
        recs[year].add((name, record_no))
        headers[year].add(header)
    report = {r.survey_year: (r.files, r.records, r.header_count) for r in jobs.ingest_yearly_exports(spark, folder).collect()}
    assert report == {y: (len(files[y]), len(recs[y]), len(headers[y])) for y in files}
    root, _ = jobs.ingest_exports(spark, folder)
    types = brute_force.inferred_types(records)
    for year in files:
        table = spark.read.parquet(f"{root}/year={year}")
        assert set(table.columns) == headers[year]
        assert table.count() == len(recs[year])
        for field in table.schema.fields:
            assert field.dataType.simpleString() == {"BIGINT": "bigint", "DOUBLE": "double", "STRING": "string"}[types[(year, field.name)]]


def test_summary_from_exports_matches_python(spark, folder):
    catalog = pq.read_table(f"{folder}/question_catalog.parquet").to_pylist()
    aliases = defaultdict(dict)
    for a in pq.read_table(f"{folder}/item_aliases.parquet").to_pylist():
        aliases[a["dimension"]][a["raw_name"]] = a["canonical_name"]
    by_record = defaultdict(dict)
    for name, year, record_no, header, value in brute_force.parsed_records(folder):
        by_record[(name, year, record_no)][header] = value
    rows = []
    for (name, year, record_no), cells in by_record.items():
        for entry in catalog:
            if entry["survey_year"] == year:
                rows.append((entry["dimension"], year, cells[entry["have_header"]], cells[entry["want_header"]]))
    expected = brute_force.summarize(rows, aliases)
    got = {tuple(r) for r in jobs.summary_from_exports(spark, folder).collect()}
    assert got == expected


LINES_SCHEMA = "source_file STRING, line_no BIGINT, line BINARY"


def lines_frame(spark, files: dict[str, list[bytes]]):
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_encoding_rules_on_made_up_files(spark):
    from tallyloom.sources.exports import detect_file_encodings, export_records, record_cells

    # Made-up export files, one per encoding case.
    files = {
        "u/survey_results_2020.csv": [b"id,v", "1,café".encode("utf-8")],
        "u/survey_results_2021.csv": [b"\xef\xbb\xbfid,v", "1,café".encode("utf-8")],
        "u/survey_results_2022.csv": [b"id,v", "1,中文".encode("gbk")],
        "u/survey_results_2023.csv": [b"id,v", "1,café".encode("latin-1")],
        "u/survey_results_2024.csv": [b"id,v", "1,México".encode("latin-1")],
        "u/survey_results_2011.csv": [b"id,v", b"1,old"],
    }
    lines = lines_frame(spark, files)
    encodings = {r.source_file: r.encoding for r in detect_file_encodings(lines).collect()}
    assert encodings == {
        "u/survey_results_2020.csv": "utf-8",
        "u/survey_results_2021.csv": "utf-8",
        "u/survey_results_2022.csv": "gbk",
        "u/survey_results_2023.csv": "latin-1",
        "u/survey_results_2024.csv": "gbk",
        "u/survey_results_2011.csv": "utf-8",
    }
    cells = {(r.survey_year, r.header): r.value for r in record_cells(export_records(lines, detect_file_encodings(lines))).collect()}
    assert cells[(2020, "v")] == "café" and cells[(2021, "id")] == "1" and cells[(2021, "v")] == "café"
    assert cells[(2022, "v")] == "中文" and cells[(2023, "v")] == "café" and cells[(2024, "v")] == "M閤ico"
    assert not any(year == 2011 for year, _ in cells)
    forced = detect_file_encodings(lines, {"u/survey_results_2024.csv": "latin-1"})
    fixed = {(r.survey_year, r.header): r.value for r in record_cells(export_records(lines, forced)).collect()}
    assert fixed[(2024, "v")] == "México"


def test_quoting_line_breaks_and_markers(spark):
    from tallyloom.sources.exports import detect_file_encodings, export_records, record_cells

    # A made-up export with a multi-line quoted cell, CRLF endings and null markers.
    files = {
        "u/survey_results_2019.csv": [
            b"id,a,b\r",
            b'1,"x, ""quoted""\r',
            b'second line",NA\r',
            b"2,None,NA;Go\r",
            b"3,n/a,",
            b'4,"",""""',
        ]
    }
    lines = lines_frame(spark, files)
    rows = record_cells(export_records(lines, detect_file_encodings(lines))).collect()
    got = {(r.record_no, r.header): r.value for r in rows}
    assert got == {
        (1, "id"): "1", (1, "a"): 'x, "quoted"\r\nsecond line', (1, "b"): None,
        (2, "id"): "2", (2, "a"): None, (2, "b"): "NA;Go",
        (3, "id"): "3", (3, "a"): None, (3, "b"): None,
        (4, "id"): "4", (4, "a"): None, (4, "b"): '"',
    }


def test_records_split_over_blocks_of_the_prefix_scan(spark):
    from tallyloom.sources.exports import detect_file_encodings, export_records

    # A made-up export whose quoted cells cross the boundaries of tiny scan blocks.
    body = [b"id,text"] + [f'{i},"line {i}'.encode() if i % 2 else f'tail {i}"'.encode() for i in range(1, 41)]
    lines = lines_frame(spark, {"u/survey_results_2018.csv": body})
    small = export_records(lines, detect_file_encodings(lines), block_lines=3).orderBy("record_no").collect()
    large = export_records(lines, detect_file_encodings(lines)).orderBy("record_no").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in large]
    assert len(small) == 20 and small[0].cells == ["1", "line 1\ntail 2"]


def test_reading_export_files_keeps_bytes_and_line_numbers(spark, folder):
    import os
    import tempfile

    from tallyloom.sources.exports import read_export_lines

    root = tempfile.mkdtemp(prefix="tallyloom-exports-")
    table = pq.read_table(f"{folder}/survey_export_lines.parquet").to_pylist()
    expected = {(r["source_file"], r["line_no"], bytes(r["line"])) for r in table}
    for name, data in brute_force.export_files(folder).items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(data)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.source_file, r.line_no, bytes(r.line)) for r in read_export_lines(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_type_inference_reads_whole_values(spark):
    from tallyloom.sources.exports import infer_column_types

    cells = spark.createDataFrame(
        [
            (2020, "ints", "12"), (2020, "ints", "-3"), (2020, "ints", None),
            (2020, "reals", "1.5"), (2020, "reals", "2"), (2020, "reals", "1e3"),
            (2020, "padded", " 12"), (2020, "padded", "4"),
            (2020, "broken", "12\n"),
            (2020, "empty", None),
            (2020, "text", "Go;Rust"),
        ],
        "survey_year INT, header STRING, value STRING",
    )
    got = {r.header: r.inferred_type for r in infer_column_types(cells).collect()}
    assert got == {"ints": "BIGINT", "reals": "DOUBLE", "padded": "STRING", "broken": "STRING", "empty": "DOUBLE", "text": "STRING"}


def test_only_a_final_carriage_return_is_dropped(spark):
    from tallyloom.sources.exports import detect_file_encodings, export_records

    # A made-up export: a header ending in two CRs, and a CRLF inside a quoted cell.
    lines = lines_frame(spark, {"u/survey_results_2020.csv": [b"a,b\r\r", b'1,"x\r', b'y"\r']})
    got = export_records(lines, detect_file_encodings(lines)).collect()
    assert [(r.headers, r.cells) for r in got] == [(["a", "b\r"], ["1", "x\r\ny"])]


def test_gbk_check_agrees_with_python_on_every_double_byte_pair(spark):
    from pyspark.sql import functions as F

    from tallyloom.sources.exports import GBK_REJECTED, enable_legacy_charsets

    enable_legacy_charsets(spark)
    pairs = [bytes([b]) for b in range(0x80, 0x100)] + [bytes([a, b]) for a in range(0x81, 0xFF) for b in range(0x30, 0x100)]

    def valid(data: bytes) -> bool:
        try:
            data.decode("gbk")
            return True
        except UnicodeDecodeError:
            return False

    df = spark.createDataFrame([(bytearray(p), valid(p)) for p in pairs], "b BINARY, expected BOOLEAN")
    wrong = df.where((~F.decode("b", "GBK").rlike(GBK_REJECTED)) != F.col("expected"))
    assert wrong.count() == 0


def test_utf8_check_agrees_with_python_on_edge_sequences(spark):
    from pyspark.sql import functions as F

    cases = [bytes([a]) for a in range(256)] + [bytes([a, b]) for a in range(0xC0, 0x100) for b in range(0x70, 0x100)]
    cases += [b"\xed\xa0\x80", b"\xed\xbf\xbf", b"\xf4\x90\x80\x80", b"\xf0\x80\x80\x80", b"\xf0\x90\x80\x80"]
    cases += [b"\xf4\x8f\xbf\xbf", b"\xe0\x80\x80", b"\xe0\xa0\x80", b"\xef\xbb\xbfabc", b"\xc0\x80", b"\xc2\x80"]

    def valid(data: bytes) -> bool:
        try:
            data.decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    df = spark.createDataFrame([(bytearray(c), valid(c)) for c in cases], "b BINARY, expected BOOLEAN")
    assert df.where(F.is_valid_utf8(F.col("b").cast("string")) != F.col("expected")).count() == 0


def test_empty_first_and_last_fields_are_kept(spark):
    from tallyloom.sources.exports import detect_file_encodings, export_records

    # A made-up export whose records start or end with empty cells.
    lines = lines_frame(spark, {"u/survey_results_2020.csv": [b"a,b,c", b",,", b",x,", b'"",,""', b"y,,"]})
    got = [r.cells for r in export_records(lines, detect_file_encodings(lines)).orderBy("record_no").collect()]
    assert got == [["", "", ""], ["", "x", ""], ["", "", ""], ["y", "", ""]]


def test_export_file_names_with_spaces_and_plus_signs(spark):
    import os
    import tempfile

    from tallyloom.sources.exports import read_export_lines

    root = tempfile.mkdtemp(prefix="tallyloom exports+")
    os.makedirs(f"{root}/up load/a+b")
    with open(f"{root}/up load/a+b/survey_results_2020.csv", "wb") as out:
        out.write(b"id,v\n1,x\n")
    got = sorted((r.source_file, r.line_no) for r in read_export_lines(spark, root).collect())
    assert got == [("up load/a+b/survey_results_2020.csv", 1), ("up load/a+b/survey_results_2020.csv", 2)]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 100])
def test_a_quote_opens_a_cell_only_at_its_start(spark, block_lines):
    """The lines are made up; the quote in `1,5" disk` is part of the text."""
    lines = ["size,note", '1,5" disk', '2,"a', 'b"",c', 'd",x"y', '3,"",""""', '4,"say ""hi"""', '"5","multi', '","', 'tail"', "6,end\r"]
    rows = [("u/survey_results_2020.csv", i, line.encode()) for i, line in enumerate(lines, 1)]
    frame = spark.createDataFrame(rows, "source_file string, line_no long, line binary")
    got = exports.export_records(frame, exports.detect_file_encodings(frame), block_lines).orderBy("record_no").collect()
    assert [r.cells for r in got] == [
        ["1", '5" disk'],
        ["2", 'a\nb",c\nd', 'x"y'],
        ["3", "", '"'],
        ["4", 'say "hi"'],
        ["5", "multi\n", "\ntail"],
        ["6", "end"],
    ]


def test_year_table_keeps_long_numbers_and_headers_that_differ_in_case(spark):
    rows = [("f", 2020, 1, ["Age", "age", "id"], ["7", "8", "123456789012345678901234"])]
    records = spark.createDataFrame(rows, "source_file string, survey_year int, record_no long, headers array<string>, cells array<string>")
    table = exports.year_table(records, 2020, exports.year_table_columns(records)[2020])
    assert table.columns == ["Age", "age_2", "id"]
    assert tuple(table.first()) == (7, 8, "123456789012345678901234")


def test_a_file_with_only_a_header_is_loaded_as_an_empty_year(spark, tmp_path):
    # Made-up exports: one with a record, one with nothing but its header.
    files = {"survey_results_2014.csv": [b"a,b", b"1,x"], "survey_results_2015.csv": [b"a,c,d"]}
    lines_frame(spark, files).write.parquet(f"{tmp_path}/survey_export_lines.parquet")
    root, report = jobs.ingest_exports(spark, str(tmp_path))
    assert sorted(tuple(r) for r in report.collect()) == [(2014, 1, 1, 2), (2015, 1, 0, 3)]
    empty = spark.read.parquet(f"{root}/year=2015")
    assert (empty.columns, empty.count()) == (["a", "c", "d"], 0)
    assert spark.read.parquet(f"{root}/year=2014").count() == 1


def test_loading_a_folder_applies_encoding_overrides(spark, tmp_path):
    # Made-up files: the bytes C3 A9 are one letter in UTF-8 and two in Latin-1; one file starts with a byte-order mark.
    (tmp_path / "old").mkdir()
    (tmp_path / "old/survey_results_2019.csv").write_bytes(b"\xef\xbb\xbfa,b\n007,caf\xc3\xa9\n")
    (tmp_path / "survey_results_2020.csv").write_bytes(b"a\ncaf\xe9")
    folder = str(tmp_path)

    def cells(overrides=None):
        return {(r.source_file, r.record_no, r.header): r.value for r in jobs.load_export_folder(spark, folder, overrides).collect()}

    old, new = "old/survey_results_2019.csv", "survey_results_2020.csv"
    detected = {(old, 1, "a"): "007", (old, 1, "b"): "caf\u00e9", (new, 1, "a"): "caf\u00e9"}
    assert cells() == detected
    assert cells({"survey_results_2019.csv": "latin-1"}) == {(old, 1, "\u00ef\u00bb\u00bfa"): "007", (old, 1, "b"): "caf\u00c3\u00a9", (new, 1, "a"): "caf\u00e9"}
    assert cells() == detected
    with pytest.raises(ValueError, match="survey_results_2020.csv as utf-8"):
        cells({new: "utf-8"})
