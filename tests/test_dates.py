import datetime as dt

import pytest
from column_cases import column_values

from recordsmith.functions import dates


@pytest.mark.parametrize("raw,expected", [
    ("05/09/1990", "1990-09-05"), ("01/02/24", "2024-02-01"), ("01/02/25", "1925-02-01"),
    ("29/02/2000", "2000-02-29"), ("29/02/1900", None), ("31/04/2020", None), ("00/01/2020", None),
    ("10/13/2020", None), ("31/12/2024", "2024-12-31"), ("01/01/2025", None),
    ("05/09/2020 10:30", "2020-09-05"), ("5/9/2020", None), (" 05/09/2020", None),
    ("2020-09-05", None), ("01/02/1500", None), (None, None),
])
def test_clean_date(spark, raw, expected):
    got = column_values(spark, [raw], lambda c: dates.clean_date(c, max_year=2024))
    assert got == [dt.date.fromisoformat(expected) if expected else None]


def test_validate_date_text(spark):
    got = column_values(spark, ["01/02/24", "05/09/1990 x", "31/02/2020", "01/02/1500", "01/02/0024"],
                        lambda c: dates.validate_date(c, max_year=2024))
    assert got == ["01/02/2024", "05/09/1990", None, "01/02/1500", "01/02/24"]


def test_parse_day_first_datetime(spark):
    got = column_values(spark, ["05/09/2024, 14:03:09", "05/09/2024", "5/9/2024 4:3:9", "31/02/2024 10:00:00",
                                "05/09/2024  14:03:09", "05/09/2024 14:03:60"], dates.parse_day_first_datetime)
    assert got == [dt.datetime(2024, 9, 5, 14, 3, 9), None, dt.datetime(2024, 9, 5, 4, 3, 9), None, None, None]


def test_parse_day_first_date(spark):
    got = column_values(spark, ["5/9/2024", "2024-09-05", "31/02/2020", "05/09/2024 ", "15/12/2001"],
                        dates.parse_day_first_date)
    assert got == [dt.date(2024, 9, 5), None, None, None, dt.date(2001, 12, 15)]


@pytest.mark.parametrize("raw,expected", [
    ("2024-09-05", "2024-09-05 00:00:00"), ("2024-09-05T10:11:12.9", "2024-09-05 10:11:12"),
    ("2024-09-05 10:11:12", "2024-09-05 10:11:12"), ("05/09/2024", "2024-05-09 00:00:00"),
    ("25/09/2024", "2024-09-25 00:00:00"), ("sem data", None), ("31/02/2020", None),
    ("2023-13-01", None), ("", None), ("N/A", None), ("1/2/2003", "2003-01-02 00:00:00"),
    ("2024-02-30", None), ("2024-09-05T24:00:00", None),
])
def test_lenient_timestamp(spark, raw, expected):
    got = column_values(spark, [raw], lambda c: dates.format_iso(dates.parse_lenient_timestamp(c)))
    assert got == [expected]


def test_lenient_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = column_values(spark, ["2024-09-05"], lambda c: dates.format_iso(dates.parse_lenient_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-09-05 00:00:00"]


def test_insert_day(spark):
    got = column_values(spark, ["65babea60100000000000000"], dates.insert_day)
    expected = dt.datetime.fromtimestamp(int("65babea6", 16), dt.timezone.utc).date()
    assert got == [expected]


def test_object_id_number_round_trip_and_order(spark):
    ids = ["65babea60100000000000000", "000000000000000000000000", "ffffffffffffffffffffffff",
           "65babea60100000000000001", "0000000000ff000000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = df.select("id", dates.object_id_text(dates.object_id_number("id")).alias("back"),
                     dates.object_id_number("id").alias("n")).collect()
    assert all(r.id == r.back for r in rows)
    assert [r.id for r in sorted(rows, key=lambda r: r.n)] == sorted(ids)


def test_insert_time(spark):
    got = column_values(spark, ["65babea60100000000000000"], lambda c: dates.format_iso(dates.insert_time(c)))
    stamp = dt.datetime.fromtimestamp(int("65babea6", 16), dt.timezone.utc)
    assert got == [stamp.strftime("%Y-%m-%d %H:%M:%S")]


def _python_day_first(text, max_year=2024):
    """The day-first rule written directly in Python, for comparison."""
    import re

    if text is None:
        return None
    m = re.match(r"([0-9]{2})/([0-9]{2})/([0-9]{2,4})", text)
    if not m:
        return None
    day, month, year_text = int(m.group(1)), int(m.group(2)), m.group(3)
    year = int(year_text)
    if len(year_text) == 2:
        year = 2000 + year if year < 25 else 1900 + year
    if year > max_year or not 1 <= month <= 12:
        return None
    try:
        dt.date(year, month, day)
    except ValueError:
        return None
    return f"{day:02d}/{month:02d}/{year}"


def test_validate_date_matches_python_on_random_text(spark):
    import random

    rng = random.Random(5)

    def part(value):
        return rng.choice([f"{value:02d}", f"{value:02d}", str(value), f"{value:03d}"])

    def year():
        return rng.choice([f"{rng.randint(0, 99):02d}", str(rng.randint(1890, 2030)), str(rng.randint(0, 999)),
                           str(rng.randint(0, 9))])

    samples = []
    for _ in range(800):
        text = f"{part(rng.randint(0, 32))}/{part(rng.randint(0, 13))}/{year()}"
        samples.append(rng.choice(["", "", " ", "x"]) + text + rng.choice(["", "", " 10:30", "x", "/"]))
    samples += [f"{d:02d}/{m:02d}/{y}" for d, m, y in [(29, 2, 2000), (29, 2, 1900), (29, 2, 2024), (31, 4, 2020)]]
    assert sum(_python_day_first(x) is not None for x in samples) > 50
    got = column_values(spark, samples, lambda c: dates.validate_date(c, max_year=2024))
    assert got == [_python_day_first(s) for s in samples]

    def as_date(text):
        valid = _python_day_first(text)
        if valid is None:
            return None
        day, month, year = (int(x) for x in valid.split("/"))
        value = dt.date(year, month, day) if year >= 1 else None
        return value if value is not None and value >= dt.date(1677, 9, 22) else None

    cleaned = column_values(spark, samples, lambda c: dates.clean_date(c, max_year=2024))
    assert cleaned == [as_date(s) for s in samples]


def _python_lenient(text):
    """The lenient timestamp rule written directly in Python, for comparison."""
    import re

    if text is None:
        return None

    def make(*parts):
        try:
            return dt.datetime(*parts)
        except ValueError:
            return None

    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return make(int(text[:4]), int(text[5:7]), int(text[8:10]))
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", text):
        return make(int(text[:4]), int(text[5:7]), int(text[8:10]), int(text[11:13]), int(text[14:16]),
                    int(text[17:19]))
    if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        a, b, year = (int(x) for x in text.split("/"))
        return make(year, a, b) or make(year, b, a)
    return None


def test_lenient_timestamp_matches_python_on_random_text(spark):
    import random

    rng = random.Random(9)

    def two(limit):
        return f"{rng.randint(0, limit):02d}"

    samples = []
    for _ in range(800):
        year = str(rng.randint(1000, 2999))
        kind = rng.randrange(4)
        if kind == 0:
            text = f"{year}-{two(13)}-{two(32)}"
        elif kind == 1:
            sep = rng.choice(["T", " ", "_"])
            frac = rng.choice(["", ".1", ".123", ".", ".12345"])
            text = f"{year}-{two(13)}-{two(32)}{sep}{two(25)}:{two(61)}:{two(61)}{frac}"
        else:
            text = f"{rng.choice([str(rng.randint(0, 32)), two(32)])}/{rng.choice([str(rng.randint(0, 13)), two(13)])}/{year}"
        samples.append(text + rng.choice(["", "", "", " ", "Z"]))
    want = [_python_lenient(s) for s in samples]
    assert sum(w is not None for w in want) > 200
    got = column_values(spark, samples, lambda c: dates.format_iso(dates.parse_lenient_timestamp(c)))
    assert got == [w.strftime("%Y-%m-%d %H:%M:%S") if w else None for w in want]
