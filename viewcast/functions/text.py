"""Parsing and text expressions for page-view log lines and model lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A whole field that is an optional sign followed by ASCII digits. Java-style
# anchors: "$" would also match before a final line break.
_INTEGER = r"\A[+-]?[0-9]+\z"
# A title made only of ASCII letters, digits and underscores; empty passes.
_PLAIN_TITLE = r"\A[A-Za-z0-9_]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str, sep: str = " ") -> Column:
    """Split on a single separator after dropping trailing empty fields.

    Trailing separators vanish, a doubled separator leaves an empty inner
    field, and tabs or carriage returns stay inside their field.
    """
    escaped = "\\" + sep if sep in r".^$|?*+()[]{}\ " else sep
    return F.split(F.rtrim(_col(line), F.lit(sep)), escaped, -1)


def strict_long(field: Column | str) -> Column:
    """A 64-bit integer when the whole field is ``[+-]?[0-9]+`` and fits, else NULL."""
    c = _col(field)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def strict_int(field: Column | str) -> Column:
    """A 32-bit integer when the whole field is ``[+-]?[0-9]+`` and fits, else NULL."""
    c = _col(field)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def in_int32(value: Column | str) -> Column:
    """True when a 64-bit value fits a signed 32-bit integer (NULL stays NULL)."""
    v = _col(value)
    return v.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def valid_title(title: Column | str) -> Column:
    """Title uses only ASCII letters, digits and underscores; the empty title passes."""
    return _col(title).rlike(_PLAIN_TITLE)


def bucket_of(views: Column | str, width: int) -> Column:
    """Fixed-width view range, truncating toward zero: -50 is 0 and -150 is -1."""
    v = _col(views).cast("bigint")
    w = F.lit(int(width)).cast("bigint")
    # Spark's remainder takes the dividend's sign, so this is exact truncation.
    return ((v - v % w) / w).cast("int")


def title_token_array(title: Column | str) -> Column:
    """The tokens of a title: trailing '_' removed, then split on '_'.

    Leading and inner empty tokens and repeats stay. The empty title gives one
    empty token; a title made only of underscores gives none.
    """
    t = _col(title)
    stripped = F.regexp_replace(t, r"_+\z", "")
    return F.when((stripped == "") & (t != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, "_", -1))


def feature_words(title: Column | str, max_len: int = 10, distinct: bool = True) -> Column:
    """Title words of 1 to ``max_len`` characters; longer words are dropped, not cut."""
    words = F.filter(F.split(_col(title), "_", -1),
                     lambda w: (F.length(w) >= 1) & (F.length(w) <= int(max_len)))
    return F.array_distinct(words) if distinct else words


def strip_control(text: Column | str) -> Column:
    """Remove leading and trailing characters with code points 0x00 to 0x20."""
    return F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def seeded_uniform(seed: int, text: Column | str) -> Column:
    """A reproducible draw in [0, 1): the first 32 bits of md5(seed ':' text)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(text)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def plain_decimal(value: Column | str) -> Column:
    """Print a positive double as a plain decimal: no exponent, no trailing zeros
    after the point and no bare point (3.0 prints '3', 2.5 prints '2.5')."""
    text = _col(value).cast("decimal(38,19)").cast("string")
    return F.regexp_replace(text, r"\.?0+\z", "")


def file_hour(file_name: Column | str) -> Column:
    """The hour in a log file name, ``pagecounts-yyyyMMdd-HH0000-…``, as a UTC
    timestamp whatever the session time zone; NULL when the name has none."""
    stamp = F.regexp_extract(_col(file_name), r"(\d{8}-\d{6})", 1)

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    made = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2),
                                part(14, 2), F.lit("UTC"))
    return F.when(stamp != "", made)


def file_day(file_name: Column | str) -> Column:
    """The ``yyyyMMdd`` day in a log file name (empty when the name has none);
    such strings sort in time order."""
    return F.regexp_extract(_col(file_name), r"(\d{8})-\d{6}", 1)
