"""Column expressions for reading raw lines and matching text.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions`` so that the work stays inside the JVM and whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the raw movie and rating lines.
FIELD_SEP = "::"

# Whitespace for keyword splitting: Unicode White_Space plus the four ASCII
# information separators, which are also treated as white space when a
# sentence is split into words.
_WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# A plain base-10 integer, optionally signed.
_PLAIN_INT = r"^[+-]?[0-9]+\z"

# A base-10 integer with surrounding white space allowed.
_PADDED_INT = r"^\s*[+-]?[0-9]+\s*$"

# A decimal number such as 1999, -3, 1987.4 or .5, surrounding white space allowed.
_DECIMAL = r"(?U)^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"

# The corrected title reading: a trailing four-digit year in parentheses,
# with one optional space before it. UNIX_LINES makes '.' and '$' treat only
# '\n' as a line end.
CORRECTED_TITLE = r"(?d)^(.*?) ?[(]([0-9]{4})[)]$"


def field_count(value: Column) -> Column:
    """Number of '::'-separated fields of a raw line (``''`` has one field).

    Separators are counted left to right without overlap, as a split does.
    """
    return ((F.length(value) - F.length(F.replace(value, F.lit(FIELD_SEP), F.lit("")))) / 2 + 1).cast("int")


def field(value: Column, i: int) -> Column:
    """The i-th (0-based) '::'-separated field of a raw line; '' when missing.

    A literal split, not a regular expression, so it stays cheap per row.
    """
    return F.split_part(value, F.lit(FIELD_SEP), F.lit(i + 1))


def title_before_year(raw_title: Column) -> Column:
    """Text before the first space-and-parenthesis, or the whole text."""
    return F.substring_index(raw_title, " (", 1)


def year_text(raw_title: Column) -> Column:
    """Text after the first '(' up to the next '(' or the end, less its last character.

    ``'Bird (The Sequel) (2014)'`` gives ``'The Sequel)'``; this is the original
    year reading, kept verbatim for compatibility.
    """
    seg = F.substring_index(F.substring_index(raw_title, "(", 2), "(", -1)
    return F.substring(seg, F.lit(1), F.greatest(F.length(seg) - 1, F.lit(0)))


def plain_int(text: Column) -> Column:
    """The integer value of a plain base-10 integer text, else null."""
    return F.when(text.rlike(_PLAIN_INT), text.try_cast("int"))


def padded_int(text: Column) -> Column:
    """The integer value of a base-10 integer with surrounding white space, else null."""
    return F.when(text.rlike(_PADDED_INT), text.try_cast("int"))


def is_decimal(text: Column) -> Column:
    """True when the text is a decimal number (white space around it allowed)."""
    return F.coalesce(text.rlike(_DECIMAL), F.lit(False))


def truncated_decimal(text: Column, farthest: int) -> Column:
    """A decimal text cut toward zero, as a BIGINT; null when it is not a decimal.

    Numbers beyond ``farthest`` on either side count as that.
    """
    whole = F.regexp_extract(text, r"(?U)^\s*([+-]?[0-9]*)", 1)
    # a text without digits before the point is 0; one with too many for a decimal is far beyond the limit
    number = F.when(whole.rlike("[0-9]"), F.coalesce(whole.try_cast("decimal(38,0)"), F.when(whole.startswith("-"), -farthest).otherwise(farthest))).otherwise(0)
    return F.when(is_decimal(text), F.greatest(F.least(number, F.lit(farthest)), F.lit(-farthest)).cast("bigint"))


def truncate(x: Column) -> Column:
    """Cut a double toward zero, as a BIGINT."""
    return x.try_cast("bigint")


def words_on_whitespace(text: Column) -> Column:
    """Split on runs of white space, dropping empty pieces and keeping repeats."""
    return F.filter(F.split(text, _WHITESPACE_RUN, -1), lambda w: w != F.lit(""))


def words_on_space(text: Column) -> Column:
    """Split on each single space, keeping empty pieces: ``''`` gives ``['']``."""
    return F.split(text, " ", -1)


def contains_all(text: Column, needles: Column) -> Column:
    """True when every string of the array is a literal substring of ``text``."""
    return F.forall(needles, lambda w: F.contains(text, w))


def code_points(text: Column) -> Column:
    """The distinct code points of a text, as an array of one-character strings."""
    return F.array_distinct(F.split(text, "", -1))


def has_all_chars(text: Column, pattern: Column) -> Column:
    """True when every code point of ``pattern`` occurs somewhere in ``text``."""
    return F.forall(code_points(pattern), lambda c: F.contains(text, c))
