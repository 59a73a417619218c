"""Judges URLs by a list of hosts and paths, behind a blocked Bloom filter.

A listed entry covers its host, all subdomains and every path that starts with
its own. A URL is therefore looked up under each host suffix and each path
prefix that an entry could have. The Bloom filter passes the few lookups that
may be listed; an exact hash join removes its false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.bloom import build_filter, may_hold

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL; both empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), path


def suffixes(host: Column, longest: int) -> Column:
    """The host's last labels: one of them, two, up to `longest`."""
    return F.array(*(F.substring_index(host, ".", -n) for n in range(1, longest + 1)))


def prefixes(path: Column, deepest: int) -> Column:
    """The path's leading folders, each up to and with its slash, down to `deepest`."""
    folders = F.array_distinct(F.array(*(F.concat(F.substring_index(path, "/", n), F.lit("/")) for n in range(1, deepest + 1))))
    return F.filter(folders, lambda folder: F.startswith(path, folder))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to `pages`, from its column `url`.

    `listed` has `host` (lower case), `path` (ending in `/`) and `verdict`; its
    entries are distinct. Of the entries that cover a URL, the longest decides;
    without one, `rule` is null and the verdict is `otherwise`, as for a null URL
    or one without `://`. Repeated rows stay repeated. Other columns stay, unless
    they have one of the four new names.
    """
    entries = listed.select(F.concat("host", "path").alias("rule"), "host", "path", "verdict")
    depth = entries.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, folders = (d or 1 for d in depth)
    words = pages.sparkSession.sparkContext.broadcast(build_filter(entries.select(F.xxhash64("rule").alias("hash"))))

    @F.pandas_udf("boolean")
    def possible(hashes):
        import pandas as pd

        return pd.Series(may_hold(words.value, hashes.to_numpy()))

    new = ("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    # Equal URLs get equal verdicts, so each is looked up once, however often it occurs.
    urls = pages.select("url").distinct().select("url", host.alias("host"), path.alias("path"))
    lookups = urls.select("url", "path", F.explode(F.array_distinct(suffixes(F.col("host"), labels))).alias("suffix"))
    lookups = lookups.select("url", "suffix", F.explode(prefixes(F.col("path"), folders)).alias("prefix"))
    lookups = lookups.select("url", F.concat("suffix", "prefix").alias("rule"))
    hits = lookups.filter(possible(F.xxhash64("rule"))).join(entries.select("rule", "verdict"), "rule")
    decided = hits.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("decided"))
    kept = [F.col(c) for c in pages.columns if c not in new]
    rows = pages.select(F.struct(*kept).alias("row"), F.col("url"), host.alias("host"), path.alias("path"))
    return rows.join(decided, "url", "left").select(
        "row.*", "host", "path", F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", F.lit(otherwise)).alias("verdict")
    )


def listing(pages: DataFrame, entries: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A table of (host, path, verdict) entries."""
    return pages.sparkSession.createDataFrame(list(entries), "host string, path string, verdict string")
