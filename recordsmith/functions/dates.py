"""Date and time parsing as Column expressions.

Everything is built from `regexp_extract`, integer arithmetic and the `try_` / guarded
constructors, so invalid input yields null under ANSI mode instead of failing the task,
and results do not depend on the session time zone (timestamps are built in UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The applicant exports were produced in 2024; later years are rejected as typing errors.
LAST_VALID_YEAR = 2024

# Pivot for two-digit years: 00-24 mean 2000-2024, 25-99 mean 1925-1999.
TWO_DIGIT_YEAR_PIVOT = 25

# Earliest date the warehouse date columns accept (the pandas Timestamp lower bound,
# 1677-09-21 00:12:43, rounded up to the first whole day).
EARLIEST_DATE = "1677-09-22"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(text: Column) -> Column:
    return F.when(text != "", text.try_cast("int"))


def is_real_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) is a Gregorian calendar day; null parts give false."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    last = (F.when(month.isin(4, 6, 9, 11), F.lit(30))
            .when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
            .otherwise(F.lit(31)))
    ok = year.isNotNull() & (month >= 1) & (month <= 12) & (day >= 1) & (day <= last)
    return F.coalesce(ok, F.lit(False))


def _day_first_parts(c: Column, max_year: int, pivot: int):
    pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{2,4})"
    day = _int(F.regexp_extract(c, pattern, 1))
    month = _int(F.regexp_extract(c, pattern, 2))
    year_text = F.regexp_extract(c, pattern, 3)
    year_num = _int(year_text)
    year = (F.when(F.length(year_text) == 2,
                   F.when(year_num < pivot, year_num + 2000).otherwise(year_num + 1900))
            .otherwise(year_num))
    valid = c.rlike(pattern) & (year <= max_year) & is_real_date(year, month, day)
    return F.coalesce(valid, F.lit(False)), year, month, day


def validate_date(c: Column | str, max_year: int = LAST_VALID_YEAR,
                  pivot: int = TWO_DIGIT_YEAR_PIVOT) -> Column:
    """Day-first date check, giving `dd/mm/yyyy` text or null.

    The text must start with two digits, `/`, two digits, `/`, two to four digits;
    anything after is ignored. Two-digit years use `pivot`; longer years are literal.
    Years after `max_year`, months outside 1-12 and days missing from the month give
    null. Day and month are zero-padded, the year is not.
    """
    valid, year, month, day = _day_first_parts(_col(c), max_year, pivot)
    text = F.concat(F.lpad(day.cast("string"), 2, "0"), F.lit("/"),
                    F.lpad(month.cast("string"), 2, "0"), F.lit("/"), year.cast("string"))
    return F.when(valid, text)


def clean_date(c: Column | str, max_year: int = LAST_VALID_YEAR,
               pivot: int = TWO_DIGIT_YEAR_PIVOT, earliest: str = EARLIEST_DATE) -> Column:
    """`validate_date` as a DATE; dates before `earliest` also give null."""
    valid, year, month, day = _day_first_parts(_col(c), max_year, pivot)
    value = F.when(valid, F.make_date(year, month, day))
    return F.when(value >= F.lit(earliest).cast("date"), value)


def parse_day_first_datetime(c: Column | str, drop: str = ",") -> Column:
    """TIMESTAMP_NTZ from `d/M/yyyy H:m:s` after deleting every character in `drop`.

    The whole remaining text must match (one space between date and time) and be a
    real date and time; `05/09/2024` without a time gives null.
    """
    text = F.translate(_col(c), drop, "") if drop else _col(c)
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
    parts = [_int(F.regexp_extract(text, pattern, i)) for i in range(1, 7)]
    day, month, year, hour, minute, second = parts
    ok = (text.rlike(pattern) & is_real_date(year, month, day) & hour.between(0, 23)
          & minute.between(0, 59) & second.between(0, 59))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_day_first_date(c: Column | str) -> Column:
    """DATE from the whole text `d/M/yyyy` (one- or two-digit day and month,
    four-digit year), else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(c, "d/M/yyyy"))


def _utc_reading(text: Column, pattern: str) -> Column:
    # A "+0000" offset makes the reading an instant in UTC, independent of the session
    # time zone; Spark's strict resolver rejects impossible dates and times.
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_lenient_timestamp(c: Column | str) -> Column:
    """Lenient TIMESTAMP reading of a text, in UTC.

    Tries, on the whole text: `yyyy-MM-dd` optionally followed by `T` or a space and
    `HH:mm:ss[.fraction]` (the fraction is dropped); then `M/d/yyyy`; then `d/M/yyyy`
    (one- or two-digit day and month). The first reading that is a real date wins;
    bare dates are midnight; anything else is null.
    """
    c = _col(c)
    iso_date = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    iso_time = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
    slash = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
    with_time = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return (F.when(c.rlike(iso_date), _utc_reading(c, "yyyy-MM-dd"))
            .when(c.rlike(iso_time), _utc_reading(with_time, "yyyy-MM-dd HH:mm:ss"))
            .when(c.rlike(slash), F.coalesce(_utc_reading(c, "M/d/yyyy"), _utc_reading(c, "d/M/yyyy"))))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a TIMESTAMP in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def format_iso(ts: Column | str, with_time: bool = True) -> Column:
    """`yyyy-MM-dd HH:mm:ss` (or `yyyy-MM-dd`) text of a TIMESTAMP in UTC, dropping
    fractions of a second; null stays null. Independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    days = F.floor(seconds / 86400)
    day_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    if not with_time:
        return day_text
    secs_of_day = (seconds - days * 86400).cast("int")
    clock = F.format_string("%02d:%02d:%02d", F.floor(secs_of_day / 3600).cast("int"),
                            F.floor((secs_of_day % 3600) / 60).cast("int"), secs_of_day % 60)
    return F.when(seconds.isNotNull(), F.concat(day_text, F.lit(" "), clock))


def insert_time(object_id: Column | str) -> Column:
    """TIMESTAMP of a 24-hex-digit object id: its first 8 hex digits are Unix seconds."""
    seconds = F.conv(F.substring(_col(object_id), 1, 8), 16, 10).cast("bigint")
    return F.timestamp_seconds(seconds)


def insert_seconds(object_id: Column | str) -> Column:
    """An object id's insert time in Unix seconds."""
    return F.conv(F.substring(_col(object_id), 1, 8), 16, 10).cast("bigint")


def insert_day(object_id: Column | str) -> Column:
    """UTC calendar day of an object id's insert time."""
    return F.date_from_unix_date(F.floor(insert_seconds(object_id) / 86400).cast("int"))


# Object ids are 24 hex digits (96 bits); as two 48-bit halves they fit an exact
# DECIMAL(29, 0) number that orders like the id text.
_HALF = 2 ** 48


def object_id_number(object_id: Column | str) -> Column:
    """Exact DECIMAL(29, 0) value of a 24-hex-digit object id, ordered like its text.

    Fixed-width, so aggregates such as `min` over it run as hash aggregates, where the
    same aggregate over the id text needs a sort-based one.
    """
    c = _col(object_id)
    hi = F.conv(F.substring(c, 1, 12), 16, 10).cast("decimal(29,0)")
    lo = F.conv(F.substring(c, 13, 12), 16, 10).cast("decimal(29,0)")
    return (hi * F.lit(_HALF).cast("decimal(29,0)") + lo).cast("decimal(29,0)")


def object_id_text(number: Column | str) -> Column:
    """The 24 lower-case hex digits of an `object_id_number` value."""
    n = _col(number)
    half = F.lit(_HALF).cast("decimal(29,0)")
    low = F.pmod(n, half)
    hi = ((n - low) / half).cast("bigint")
    lo = low.cast("bigint")
    return F.lower(F.concat(F.lpad(F.conv(hi.cast("string"), 10, 16), 12, "0"),
                            F.lpad(F.conv(lo.cast("string"), 10, 16), 12, "0")))
