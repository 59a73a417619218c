"""Column helpers for multi-select survey text.

Everything here builds JVM-side Column expressions (no Python UDFs), so the
helpers stay inside whole-stage code generation wherever Spark allows it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping tokens and testing blank
# answers: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000 (the set Python's str.strip removes).
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# Whole-cell values read as "no answer" (the default null markers of common
# CSV readers): '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
# '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
# 'n/a', 'nan', 'null'.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Java regex character class body matching one white-space character. Ranges spare
# each tested character a comparison with every single one.
WHITESPACE_CLASS = r"\u0009-\u000D\u001C-\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_marker(c: Column | str) -> Column:
    """True when the whole value is one of NULL_MARKERS (case-sensitive)."""
    return _col(c).isin(*NULL_MARKERS)


def null_if_marker(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or a whole-cell null marker."""
    c = _col(c)
    return F.when(~c.isin(*NULL_MARKERS), c)


def has_content(c: Column | str) -> Column:
    """True when the value holds a character outside WHITESPACE; NULL is False."""
    return F.coalesce(_col(c).rlike(f"[^{WHITESPACE_CLASS}]"), F.lit(False))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing WHITESPACE characters."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def quote_separator(separator: str) -> str:
    """A Java regex matching `separator` literally.

    One escaped character is split on without a regex; any other pattern is
    compiled anew for each text that is split.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    if len(separator) == 1 and separator in string.punctuation:
        return "\\" + separator
    return "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_tokens(c: Column | str, separator: str = ";") -> Column:
    """Split an answer on a literal separator, strip each token, drop empty ones.

    A NULL answer gives an empty array, so one-sided respondents survive
    array unions. When the separator holds no white space, the stripping is
    done on the whole string (white space around each separator and at both
    ends) before splitting, which keeps the work in generated code; otherwise
    each token is stripped after splitting. That stripping tries every
    character of a text, so texts that need none go without it; a search that
    starts at the separators tells which.
    """
    text = F.coalesce(_col(c), F.lit(""))
    if any(ch in WHITESPACE for ch in separator):
        parts = F.split(text, quote_separator(separator))
        return F.filter(F.transform(parts, strip_ws), lambda t: F.length(t) > 0)
    space, mark = f"[{WHITESPACE_CLASS}]", quote_separator(separator)
    # With a separator at both ends, the ends of the text need no test of their own.
    loose = F.concat(F.lit(separator), text, F.lit(separator)).rlike(f"{mark}(?:{space}|(?<={space}{mark}))")
    tight = strip_ws(F.regexp_replace(text, f"{space}*{mark}{space}*", separator.replace("\\", "\\\\").replace("$", "\\$")))
    return F.array_remove(F.split(F.when(loose, tight).otherwise(text), mark), "")


def canonicalize(tokens: Column, alias_map: Column) -> Column:
    """Replace each token found in `alias_map` by its canonical name, once.

    A NULL map (a dimension without aliases) leaves every token unchanged.
    """
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(alias_map, t), t))


def canonical_items(c: Column | str, alias_map: Column, separator: str = ";") -> Column:
    """Distinct canonical item names of one multi-select answer.

    De-duplication follows aliasing, so 'HTML;CSS' mapped to one name gives it once.
    """
    return F.array_distinct(canonicalize(split_tokens(c, separator), alias_map))


def fold_name(c: Column | str) -> Column:
    """Lower case with every character that is not a letter or digit removed."""
    return F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]", "")
