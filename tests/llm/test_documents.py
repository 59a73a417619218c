"""Near duplicates, languages, shards, URLs and dialogues on small tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyloom.llm import chat_format, language_id, near_dedup, sharding, url_filter
from tallyloom.llm.components import components


def test_near_duplicates_equal_all_pairs(documents):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c"]
    for _ in range(6):
        base = [chance.choice(words) for _ in range(60)]
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[chance.randrange(60)] = chance.choice(words)
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in near_dedup.near_duplicates(documents(enumerate(texts)), words=2).collect()}

    def shingles(text):
        split = (text or "").lower().replace("\t", " ").split(" ")
        split = [w for w in split if w]
        return {tuple(split[i : i + 2]) for i in range(max(1, len(split) - 1))} if split else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    for i, held in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(held), root[i], root[i] == i)


def test_near_duplicates_of_nothing(documents):
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 31)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(21)} | {(30, 30), (31, 30)}


def test_language_of_held_out_texts(spark):
    chance = random.Random(2)
    syllables = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ber tz".split()}
    rows = [(i, " ".join("".join(chance.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i in range(120) for lang in [chance.choice(["aa", "bb"])]]
    docs = spark.createDataFrame([*rows, (200, None, None), (201, "12 !?", "aa"), (202, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows)
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify_languages(unlabelled).collect()} == {"und"}


def test_rare_languages_stay_known_in_a_large_table(spark):
    chance = random.Random(4)
    syllables = {"aa": "ka lo mi tu re", "bb": "sch ung ein ber tz", "cc": "ou eau que la ment", "rare": "ka lo vy zu mi", "single": "xi qo wu"}
    counts = {"aa": 3000, "bb": 2000, "cc": 1000, "rare": 12, "single": 1}
    rows = [(lang, " ".join("".join(chance.choices(syllables[lang].split(), k=3)) for _ in range(20))) for lang, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.train(docs, training_rows=300, language_rows=20)
    assert model.languages == sorted(counts)
    right = Counter(lang for lang, text in rows if model.predict(text)[0] == lang)
    assert right["rare"] == 12 and right["single"] == 1 and all(right[lang] >= 0.99 * n for lang, n in counts.items())


def test_shards_are_even_and_keep_equal_texts_together(documents):
    rows = [(i, f"text {i % 37 if i < 74 else i}") for i in range(201)] + [(5, None), (5, None), (6, "")]
    got = sharding.balanced_shards(documents(rows)).collect()
    slots: dict[int, list] = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(got) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes: dict[int, set] = {}
    for row in got:
        if row.doc_id < 74 and row.size > 1:
            homes.setdefault(row.text_crc32, set()).add(row.shard)
    assert all(len(h) == 1 for h in homes.values())
    crowd = sharding.balanced_shards(documents([(i, "same") for i in range(50)])).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in crowd) == [6] * 6 + [7] * 2
    assert sharding.balanced_shards(documents([])).count() == 0


def test_a_hot_text_leaves_small_groups_whole(documents):
    groups = {"hot": 800, **{f"triple {i}": 3 for i in range(500)}, **{f"single {i}": 1 for i in range(100)}}
    texts = [text for text, n in groups.items() for _ in range(n)]
    got = sharding.balanced_shards(documents(enumerate(texts))).collect()
    homes: dict[str, set] = {}
    for row in got:
        homes.setdefault(texts[row.doc_id], set()).add(row.shard)
    assert {text for text, home in homes.items() if len(home) > 1} == {"hot"} and len(homes["hot"]) == 3
    assert sorted(Counter(r.shard for r in got).values()) == [300] * 8


def test_plans_fill_every_shard_and_split_little():
    chance = random.Random(3)
    for _ in range(200):
        groups = Counter((chance.choice([2, 2, 3, 5, 9, 40]), chance.randrange(4)) for _ in range(chance.randrange(1, 60)))
        total = sum(size * n for (size, _), n in groups.items())
        quota = sharding.quotas(total, 4)
        runs, split = sharding.plan(groups, quota)
        held, seen = [0] * 4, Counter()
        for run in runs:
            held[run.target] += (run.last - run.first) * (run.end - run.start)
            seen[run.size, run.liked] += (run.last - run.first) * (run.end - run.start)
        assert held == quota and split < 4
        assert seen == {key: key[0] * n for key, n in groups.items()}


def test_urls(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "https://example.com/de/1#a": ("example.com", "/de/1", "example.com/de/", "block"),
        "https://net": ("net", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in [*expected, "no url"]], "url string, suffix string")
    listed = url_filter.listing(pages, [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")])
    rows = url_filter.judge_urls(pages, listed).collect()
    assert len(rows) == len(expected) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.url] and r.suffix == "kept" for r in rows)


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, None, None, None), (2, 0, "system", "x")]
    turns += [(3, i, "cy", str(i)) for i in range(300)]
    got = {(r.conv_id, r.participant, r.part): r for r in chat_format.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, p, n) for p in ("ann", "bob", "unnamed") for n in (-1, 0)} | {(3, "cy", 0), (3, "cy", 1)}
    ann = got[1, "ann", 0]
    assert ann.rendered == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob|>\nYo<|end|>\n"
    assert [ann.rendered[m.start : m.end] for m in ann.mask] == ["Hi<|end|>"]
