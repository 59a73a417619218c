"""Yearly CSV exports delivered as lines: encodings, records, types and raw tables.

The input `lines` frame has one row per physical line: `source_file`,
`line_no` (1-based, line 1 is the header) and `line` (the bytes without the
line feed). Files can be large, so no step gathers a whole file into one
task: encodings are tested line by line, and records are found with a
two-level scan over open quotes (per block of lines, then per file over
block summaries). Lines are parsed once, into a stored table of records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import NULL_MARKERS, quote_separator
from tallyloom.session import table_path

EXPORT_YEAR_PATTERN = r"survey_results_(\d{4})\.csv$"
FIRST_EXPORT_YEAR = 2012
LAST_EXPORT_YEAR = 2025

# Candidate encodings in the order they are tried.
ENCODINGS = ("utf-8", "gbk", "latin-1")
_JAVA_CHARSETS = {"utf-8": "UTF-8", "gbk": "GBK", "latin-1": "ISO-8859-1"}

# Lines per block of the prefix scan: a block is one window partition, and
# each file contributes one row per block to the block-offset window.
SCAN_BLOCK_LINES = 100_000

# Header lists that are broadcast at most, one for each file; with more files, records meet them by file and block.
MAX_BROADCAST_HEADERS = 10_000

STORED_RECORDS = "source_file STRING, block BIGINT, record_no BIGINT, cells ARRAY<STRING>, survey_year INT"

# One CSV field after its leading comma (records are matched with a comma
# put in front, so no match is ever empty and no field is skipped): a quoted
# field with doubled quotes, or an unquoted run up to the next comma. The
# possessive quantifiers make the matcher step over whole runs of text, so a
# cell of thousands of characters needs no deep backtracking stack.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# A line, with a comma put in front, at whose end a quoted cell is still open. A
# quote opens a cell only right after a comma; elsewhere it is part of the text.
OPEN_AT_END = r'\A(?:,(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+))*+,"(?:[^"]++|"")*+\z'

EXPORT_FILE_GLOB = "survey_results_*.csv"

BYTE_ORDER_MARK = "﻿"

# Characters in Java's GBK decoding that mark a byte sequence the GBK code
# table does not define: the replacement character, the Private Use Area
# U+E000-U+F8FF (Java maps the user-defined double-byte areas there) and the
# euro sign (Java maps the undefined pair A2 E3 to it).
GBK_REJECTED = "[\\uFFFD\\uE000-\\uF8FF\\u20AC]"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow `decode(..., 'GBK')` and make it substitute U+FFFD for bad bytes.

    Spark 4 limits `decode` to a few charsets and raises on malformed input
    unless these settings are on; they must stay on until the action runs.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def export_year(source_file: F.Column | str = "source_file") -> F.Column:
    """The <year> of a name ending survey_results_<year>.csv, else NULL."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    year = F.regexp_extract(c, EXPORT_YEAR_PATTERN, 1)
    return F.when(year != "", year.cast("int"))


def read_export_lines(spark: SparkSession, folder: str, file_glob: str = EXPORT_FILE_GLOB) -> DataFrame:
    """Export files under `folder` (searched recursively) as (source_file, line_no, line) rows.

    Files are read with the text source split on line feeds only, so each
    line keeps its exact bytes, a trailing carriage return included; no
    decoding happens here. Large files are read in parallel splits. Line
    numbers come from a two-level count: lines per (file, split) give each
    split's offset within its file, and a line's position within its split
    comes from the row id, which increases in reading order within a split.
    `source_file` is the path relative to `folder`. The line reader drops
    a UTF-8 byte-order mark at the start of a file, which is text in other
    encodings; it is put back where the lines are shorter than the file.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    base = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toString().rstrip("/")
    raw = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .text(folder)
    )
    rows = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").cast("binary").alias("line"),
    )
    splits = rows.groupBy("_path", "_split").agg(
        F.min("_id").alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.first("_size").alias("_size"),
    )
    before = F.sum("_lines").over(Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    # A last line without a line feed makes the file one byte shorter, the three-byte mark longer.
    marked = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("_path")) >= 2
    offsets = splits.select("_path", "_split", "_first", F.coalesce(before, F.lit(0)).alias("_offset"), marked.alias("_marked"))
    numbered = rows.join(offsets, ["_path", "_split"])
    line_no = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    mark = F.encode(F.lit(BYTE_ORDER_MARK), "UTF-8")
    # File paths come back percent-encoded; decode them (protecting a literal
    # '+' from url_decode), then strip the folder's qualified path.
    decoded = F.url_decode(F.regexp_replace("_path", "\\+", "%2B"))
    relative = F.regexp_replace(decoded, "^" + quote_separator(base) + "/", "")
    return numbered.select(
        relative.alias("source_file"),
        line_no.alias("line_no"),
        F.when(F.col("_marked") & (line_no == 1), F.concat(mark, F.col("line"))).otherwise(F.col("line")).alias("line"),
    )


def forced_encoding(overrides: dict[str, str]) -> F.Column:
    """The encoding that `overrides` gives a file by its whole name or by its name without folders, else NULL."""
    bad = set(overrides.values()) - set(ENCODINGS)
    if bad:
        raise ValueError(f"unsupported encodings {sorted(bad)}; choose from {ENCODINGS}")
    forced = F.create_map(*[F.lit(x) for pair in sorted(overrides.items()) for x in pair])
    base_name = F.regexp_extract("source_file", r"[^/]*\z", 0)
    return F.coalesce(F.try_element_at(forced, F.col("source_file")), F.try_element_at(forced, base_name))


def require_decodable(lines: DataFrame, overrides: dict[str, str]) -> None:
    """Raise, naming the files, when an override can't decode a file's bytes."""
    enable_legacy_charsets(lines.sparkSession)
    rows = lines.withColumn("_forced", forced_encoding(overrides)).where(F.col("_forced").isin("utf-8", "gbk"))
    valid = F.when(F.col("_forced") == "utf-8", F.is_valid_utf8(F.col("line").cast("string"))).otherwise(
        ~F.decode("line", "GBK").rlike(GBK_REJECTED)
    )
    failed = rows.where(~valid).select("source_file", "_forced").distinct().orderBy("source_file").collect()
    if failed:
        raise ValueError("bytes that the given encoding can't decode: " + ", ".join(f"{r.source_file} as {r._forced}" for r in failed))


def detect_file_encodings(lines: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Per source_file, the first of UTF-8, GBK, Latin-1 that decodes every byte.

    A line feed byte is never part of a multi-byte character in UTF-8 or GBK,
    so a file decodes exactly when each of its lines does; the test is a
    per-line check folded with `bool_and`, never a whole-file string. A
    leading byte-order mark is valid UTF-8. GBK validity is read from Java's
    decoder output (see GBK_REJECTED). `overrides` maps file names to a
    forced encoding.
    """
    enable_legacy_charsets(lines.sparkSession)
    checks = lines.select(
        "source_file",
        F.is_valid_utf8(F.col("line").cast("string")).alias("utf8_ok"),
        (~F.decode("line", "GBK").rlike(GBK_REJECTED)).alias("gbk_ok"),
    )
    per_file = checks.groupBy("source_file").agg(F.bool_and("utf8_ok").alias("utf8_ok"), F.bool_and("gbk_ok").alias("gbk_ok"))
    detected = F.when(F.col("utf8_ok"), F.lit("utf-8")).when(F.col("gbk_ok"), F.lit("gbk")).otherwise(F.lit("latin-1"))
    out = per_file.select("source_file", detected.alias("encoding"))
    return out.withColumn("encoding", F.coalesce(forced_encoding(overrides), "encoding")) if overrides else out


def _decoded_text(line: F.Column, encoding: F.Column) -> F.Column:
    text = F.when(encoding == "utf-8", F.decode(line, _JAVA_CHARSETS["utf-8"]))
    text = text.when(encoding == "gbk", F.decode(line, _JAVA_CHARSETS["gbk"]))
    return text.otherwise(F.decode(line, _JAVA_CHARSETS["latin-1"]))


def _join_by_block(rows: DataFrame, per_file: DataFrame) -> DataFrame:
    """Give each of `rows` its file's row of `per_file`, without gathering a file's rows in one task.

    The rows are dealt by `source_file` and `block`; only the list of blocks meets `per_file` by file.
    """
    blocks = rows.select("source_file", "block").distinct().join(per_file, "source_file")
    return rows.join(blocks, ["source_file", "block"])


def decoded_lines(lines: DataFrame, encodings: DataFrame, block_lines: int = SCAN_BLOCK_LINES) -> DataFrame:
    """Lines of loadable exports as text, without the byte-order mark, with their block of `block_lines` lines.

    A trailing carriage return stays: it ends the record (CRLF) unless the
    line break lies inside a quoted cell, which `parsed_records` decides.
    """
    enable_legacy_charsets(lines.sparkSession)
    loadable = lines.select(
        "source_file",
        export_year().alias("survey_year"),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).alias("block"),
        "line_no",
        "line",
    ).where(F.col("survey_year").between(FIRST_EXPORT_YEAR, LAST_EXPORT_YEAR))
    text = _decoded_text(F.col("line"), F.col("encoding"))
    text = F.when(
        (F.col("line_no") == 1) & (F.col("encoding") == "utf-8") & text.startswith(BYTE_ORDER_MARK), F.substring(text, 2, 1 << 30)
    ).otherwise(text)
    return _join_by_block(loadable, encodings).select("source_file", "survey_year", "block", "line_no", text.alias("text"))


def _state_before(rows: DataFrame, order: Window, after_closed: F.Column, after_open: F.Column) -> DataFrame:
    """Add `_if_closed` and `_if_open`: whether a cell is open before each row, for both states before the first."""
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    swaps = rows.withColumn("_swap", (after_closed > after_open).cast("int"))
    swaps = swaps.withColumn("_swaps", F.sum("_swap").over(order))
    fixed = F.when(after_closed == after_open, F.struct(after_closed.alias("state"), F.col("_swaps").alias("swaps")))
    swaps = swaps.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(before))
    since = F.coalesce(F.col("_swaps") - F.col("_swap"), F.lit(0))
    known = (F.col("_fixed.state") + since - F.col("_fixed.swaps")) % 2
    return (
        swaps.withColumn("_if_closed", F.coalesce(known, since % 2).cast("int"))
        .withColumn("_if_open", F.coalesce(known, (since + 1) % 2).cast("int"))
        .drop("_swap", "_swaps", "_fixed")
    )


def _numbered_lines(text: DataFrame) -> DataFrame:
    """Give each decoded line its 0-based record number (the header record is 0) and the block where that record starts.

    A line starts a record unless a quoted cell is open at its start. Each line
    either closes or opens whatever it finds, keeps it, or swaps it; so the state
    at a line follows from the last line that fixed it and the swaps since.
    One windowed pass per (file, block) finds each line's state and start
    counts for both states entering the block. A small per-file pass over the
    block summaries then tells which one holds, so no window ever holds a
    whole file.
    """
    quoted = F.col("text").contains('"')
    closed_start = quoted & F.concat(F.lit(","), F.col("text")).rlike(OPEN_AT_END)
    open_start = ~quoted | F.concat(F.lit(',"'), F.col("text")).rlike(OPEN_AT_END)
    stated = text.withColumn("_after_closed", closed_start.cast("int")).withColumn("_after_open", open_start.cast("int"))
    in_block = Window.partitionBy("source_file", "block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    lines = _state_before(stated, in_block, F.col("_after_closed"), F.col("_after_open"))
    lines = lines.withColumn("_even_before", F.coalesce(F.sum(1 - F.col("_if_closed")).over(before), F.lit(0))).withColumn(
        "_odd_before", F.coalesce(F.sum(1 - F.col("_if_open")).over(before), F.lit(0))
    )
    ends = {s: F.when(F.col(f"_if_{s}") == 0, F.col("_after_closed")).otherwise(F.col("_after_open")) for s in ("closed", "open")}
    blocks = lines.groupBy("source_file", "block").agg(
        F.max_by(ends["closed"], "line_no").alias("_after_closed"),
        F.max_by(ends["open"], "line_no").alias("_after_open"),
        F.count_if(F.col("_if_closed") == 0).alias("_even"),
        F.count_if(F.col("_if_open") == 0).alias("_odd"),
    )
    by_block = Window.partitionBy("source_file").orderBy("block")
    blocks = _state_before(blocks, by_block, F.col("_after_closed"), F.col("_after_open")).withColumn("_enter", F.col("_if_closed"))
    blocks = blocks.withColumn("_starts", F.when(F.col("_enter") == 0, F.col("_even")).otherwise(F.col("_odd")))
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_starts_before", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)))
    # The block where a record starts that is still open when this block begins.
    blocks = blocks.withColumn("_open_since", F.last(F.when(F.col("_starts") > 0, F.col("block")), ignorenulls=True).over(earlier))
    joined = lines.join(blocks.select("source_file", "block", "_enter", "_starts_before", "_open_since"), ["source_file", "block"])
    state = F.when(F.col("_enter") == 0, F.col("_if_closed")).otherwise(F.col("_if_open"))
    starts_here = F.when(F.col("_enter") == 0, F.col("_even_before")).otherwise(F.col("_odd_before")) + (state == 0).cast("long")
    # A CRLF line break between records drops its CR; inside a quoted cell
    # the cell keeps the CR as part of its text.
    ends_record = F.when(state == 0, F.col("_after_closed")).otherwise(F.col("_after_open")) == 0
    return joined.select(
        "source_file",
        "survey_year",
        F.when(starts_here > 0, F.col("block")).otherwise(F.col("_open_since")).alias("block"),
        "line_no",
        F.when(ends_record, F.regexp_replace("text", "\r\\z", "")).otherwise(F.col("text")).alias("text"),
        (F.col("_starts_before") + starts_here - 1).alias("record_no"),
    )


def parsed_records(lines: DataFrame, encodings: DataFrame, block_lines: int = SCAN_BLOCK_LINES) -> DataFrame:
    """One row per CSV record, the header record (record_no 0) included: its file, year, block and cells.

    A line starts a record unless it lies inside a quoted cell. A quote opens a
    cell only at its start; elsewhere it is text. A quoted cell may hold
    commas, line breaks and doubled quotes. Cells are unquoted but otherwise
    exact; markers stay as text. `block` is the block of lines where the record starts.
    """
    numbered = _numbered_lines(decoded_lines(lines, encodings, block_lines))
    records = numbered.groupBy("source_file", "survey_year", "block", "record_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts")
    )
    record = F.array_join(F.transform("_parts", lambda p: p["text"]), "\n")
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), 1)
    unquoted = F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return records.select("source_file", "block", "record_no", unquoted.alias("cells"), "survey_year")


def store_records(lines: DataFrame, encodings: DataFrame, path: str, block_lines: int = SCAN_BLOCK_LINES) -> None:
    """Parse the lines once and store their records in the new folder `path`, partitioned by survey year."""
    parsed_records(lines, encodings, block_lines).write.partitionBy("survey_year").parquet(path)


def read_records(spark: SparkSession, path: str, keep_header: bool = False) -> DataFrame:
    """The records stored in `path`: source_file, survey_year, record_no, headers, cells.

    Each file's header record supplies `headers` to its data records.
    `keep_header` also returns the header records, without cells, so that a
    file that has nothing else still shows.
    """
    stored = spark.read.schema(STORED_RECORDS).parquet(path)
    headers = stored.where(F.col("record_no") == 0).select("source_file", F.col("cells").alias("headers"))
    data = stored.where(F.col("record_no") > 0)
    if keep_header:
        data = stored.withColumn("cells", F.when(F.col("record_no") > 0, F.col("cells")).otherwise(F.array().cast("array<string>")))
    if headers.limit(MAX_BROADCAST_HEADERS + 1).count() <= MAX_BROADCAST_HEADERS:
        joined = data.join(F.broadcast(headers), "source_file")
    else:
        joined = _join_by_block(data, headers)
    return joined.select("source_file", "survey_year", "record_no", "headers", "cells")


def export_records(lines: DataFrame, encodings: DataFrame, block_lines: int = SCAN_BLOCK_LINES) -> DataFrame:
    """Every data record of the loadable exports, parsed into the shared storage and read from there."""
    path = table_path(lines.sparkSession, f"parsed_exports/{uuid.uuid4().hex}")
    store_records(lines, encodings, path, block_lines)
    return read_records(lines.sparkSession, path)


def record_cells(records: DataFrame) -> DataFrame:
    """Long form: one row per (record, header) with the value, NULL for markers and empty cells."""
    cells = records.select(
        "source_file",
        "survey_year",
        "record_no",
        "cells",
        F.posexplode("headers").alias("_pos", "header"),
    )
    value = F.get(F.col("cells"), F.col("_pos"))
    return cells.select(
        "source_file",
        "survey_year",
        F.col("record_no").cast("bigint").alias("record_no"),
        "header",
        F.when(~value.isin(*NULL_MARKERS), value).alias("value"),
    )


INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _type_stats(value: F.Column) -> list[F.Column]:
    present = value.isNotNull()
    return [
        F.count_if(present).alias("_n"),
        F.count_if(present & value.rlike(INTEGER_TEXT)).alias("_ints"),
        F.count_if(present & value.rlike(DECIMAL_TEXT)).alias("_decimals"),
    ]


def _inferred_type() -> F.Column:
    return (
        F.when(F.col("_n") == 0, F.lit("DOUBLE"))
        .when(F.col("_ints") == F.col("_n"), F.lit("BIGINT"))
        .when(F.col("_decimals") == F.col("_n"), F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )


def infer_column_types(cells: DataFrame) -> DataFrame:
    """Per (survey_year, header): BIGINT, DOUBLE or STRING from its non-null values.

    All values integers gives BIGINT; all decimal numbers gives DOUBLE; a
    column with no value at all is DOUBLE; anything else is STRING. Values
    are not trimmed. One grouping with map-side partial counts.
    """
    stats = cells.groupBy("survey_year", "header").agg(*_type_stats(F.col("value")))
    return stats.select("survey_year", "header", _inferred_type().alias("inferred_type"))


def year_table_columns(records: DataFrame) -> dict[int, list[tuple[str, str]]]:
    """Per loaded year, its columns in header order with their inferred types.

    One grouping over (year, header) gives each header's first position and
    its type. This is schema metadata (headers times years), the only thing
    the raw table writer needs on the driver to name columns.
    """
    cells = records.select("survey_year", "cells", F.posexplode("headers").alias("pos", "header"))
    value = F.get(F.col("cells"), F.col("pos"))
    value = F.when(~value.isin(*NULL_MARKERS), value)
    too_long = F.count_if(value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNull())
    stats = cells.groupBy("survey_year", "header").agg(F.min("pos").alias("pos"), too_long.alias("_too_long"), *_type_stats(value))
    # Whole numbers beyond 64 bits stay text, so that none is lost.
    stored_type = F.when(F.col("_too_long") > 0, F.lit("STRING")).otherwise(_inferred_type())
    rows = stats.select("survey_year", "header", "pos", stored_type.alias("inferred_type"))
    out: dict[int, list[tuple[str, str]]] = {}
    for row in rows.orderBy("survey_year", "pos", "header").collect():
        out.setdefault(row.survey_year, []).append((row.header, row.inferred_type))
    return out


def cell_text(header: str) -> F.Column:
    """A record's own text under `header`, NULL for a null marker or a missing cell."""
    value = F.get(F.col("cells"), F.array_position(F.col("headers"), F.lit(header)).cast("int") - 1)
    return F.when(~value.isin(*NULL_MARKERS), value)


def year_table(records: DataFrame, year: int, columns: list[tuple[str, str]]) -> DataFrame:
    """One year's wide raw table: a typed column per header, null markers as NULL.

    Column names differ in more than case: a header that repeats an earlier one
    in another case gets its column's position appended.
    """
    rows = records.where((F.col("survey_year") == year) & (F.col("record_no") > 0))
    selected, taken = [], set()
    for position, (header, inferred) in enumerate(columns, 1):
        name = header if header.lower() not in taken else f"{header}_{position}"
        taken.add(name.lower())
        selected.append(cell_text(header).try_cast(inferred.lower()).alias(name))
    return rows.select(*selected)
