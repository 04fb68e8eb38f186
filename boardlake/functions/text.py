"""Column expressions for the scalar text work of extraction and search.

Everything here is a JVM-side expression, so it stays inside whole-stage code
generation; there is no Python in these paths.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space plus the separators
# U+001C..U+001F; Java's (?U)\s covers the former only.
WS = r"[\s\x1c-\x1f]"
STRIP = r"(?U)^" + WS + r"+|" + WS + r"+\z"

# A dotted quad of 1-3 digit groups, unanchored and unvalidated.
IPV4 = r"(?U)\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
# A comment's year-less time, MM/dd HH:mm.
MMDD = r"(?U)\d\d/\d\d \d\d:\d\d"

# The post header's time, "%a %b %d %H:%M:%S %Y" read as Python's strptime
# reads it: white space runs separate the fields, case is ignored, the weekday
# is not checked, and the whole text must match.  Digits are mapped to ASCII
# before matching, so any Unicode decimal digit counts; ranges are checked after.
CTIME = (
    r"(?i)^(?:mon|tue|wed|thu|fri|sat|sun)" + WS + r"+"
    r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)" + WS + r"+"
    r"([0-9]{1,2})" + WS + r"+"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})" + WS + r"+"
    r"([0-9]{4})\z"
)

# Month abbreviations in calendar order.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode database."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_DIGITS_SRC, _DIGITS_DST = _decimal_digit_table()


def ascii_digits(c: Column) -> Column:
    """Map any Unicode decimal digit to its ASCII digit, so it can be cast."""
    return F.translate(c, _DIGITS_SRC, _DIGITS_DST)


def strip(c: Column) -> Column:
    """Unicode strip, as Python's str.strip() with no argument."""
    return F.regexp_replace(c, STRIP, "")


def quoted_id_pattern(board: Column) -> Column:
    """'<board>/(.*)\\.html' with the board taken literally; '.' stops at \\n only."""
    safe = F.replace(board, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit("(?d)\\Q"), safe, F.lit("\\E/(.*)\\.html"))


def single_id(link: Column, board: Column) -> Column:
    """The captured group when the board pattern matches exactly once, else null."""
    matches = F.regexp_extract_all(link, quoted_id_pattern(board), F.lit(1))
    return F.when(F.size(matches) == 1, F.get(matches, 0))


def parse_ctime(text: Column) -> Column:
    """Zoneless timestamp from the header time text, or null when it does not parse.

    Capture groups of CTIME: 1 month name, 2 day, 3 hour, 4 minute, 5 second,
    6 year.  Impossible dates (Feb 30) give null through try_make_timestamp_ntz.
    """
    t = ascii_digits(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, CTIME, i).try_cast("int")

    month_name = F.lower(F.regexp_extract(t, CTIME, 1))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name).cast("int")
    day, hour, minute, second, year = part(2), part(3), part(4), part(5), part(6)
    valid = (
        F.regexp_like(t, F.lit(CTIME))
        & day.between(1, 31)
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (year >= 1)
    )
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


# Search tokens: every Han character alone, else maximal runs of Unicode
# letters and digits; the text is lower-cased first.
TOKEN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Search tokens of a text, in order; [] for null text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def zoneless(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, with no time-zone conversion.

    Python datetimes become Spark literals through the process's local zone;
    going through ISO text keeps the wall-clock value exactly.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_ntz(ts: Column, unit: str) -> Column:
    """Truncate a zoneless timestamp to hour, day, week (Monday), month or year.

    Built from its own fields, so no session time zone (or its daylight-saving
    gaps) is involved.
    """
    if unit == "hour":
        return F.try_make_timestamp_ntz(
            F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
        )
    day = F.to_date(ts)
    start = day if unit == "day" else F.trunc(day, unit)
    return F.try_make_timestamp_ntz(
        F.year(start), F.month(start), F.dayofmonth(start), F.lit(0), F.lit(0), F.lit(0)
    )
