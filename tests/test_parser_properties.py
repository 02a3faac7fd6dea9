"""Property checks: the strict parsers agree with plain-Python readings of the same rules."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablecraft.functions import iso_date, strict_integer, text_decimal

DIGITS = st.text(alphabet="0123456789", min_size=1, max_size=12)
NUMBERISH = st.one_of(
    DIGITS,
    st.builds(lambda s, d: f"{s}{d}", st.sampled_from(["", "-", "+", " ", "$"]), DIGITS),
    st.builds(lambda a, b: f"{a}.{b}", DIGITS, DIGITS),
    st.text(alphabet="0123456789.-+ eE$,", max_size=10),
)
DATEISH = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


def py_integer(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    value = int(text.strip())
    return value if -(2**63) <= value < 2**63 else None


def py_decimal(text):
    if text is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*", text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < 1000 else None


def py_date(text):
    """The text of a valid proleptic-calendar date (year 0 included), else None."""
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    leap = (y % 4 == 0 and y % 100 != 0) or y % 400 == 0
    if not 1 <= m <= 12:
        return None
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return text if 1 <= d <= days else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(NUMBERISH, min_size=1, max_size=60))
def test_integer_and_decimal_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", strict_integer("t").alias("i"), text_decimal("t", 5, 2).alias("p")).collect()
    for row in got:
        assert row["i"] == py_integer(row["t"]), row
        assert row["p"] == py_decimal(row["t"]), row


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(DATEISH, min_size=1, max_size=60))
def test_date_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    # Compared as text: year 0 is a valid date here but not a Python date.
    for row in df.select("t", iso_date("t").cast("string").alias("d")).collect():
        assert row["d"] == py_date(row["t"]), row


TIMEISH = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, f, sep: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{f}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61), st.sampled_from(["", ".5", ".05", ".123456", ".000000", ".1234"]),
        st.sampled_from(["T", "T", " ", "t"]),
    ),
    st.text(alphabet="0123456789-:T. ", max_size=22),
)


def py_local_timestamp(text):
    """The ISO local date-time ``YYYY-MM-DDTHH:MM:SS[.fraction]`` as text, else None."""
    import datetime as dt

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    text = value.isoformat(sep=" ", timespec="seconds")
    if value.microsecond:
        text += "." + f"{value.microsecond:06d}".rstrip("0")
    return text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TIMEISH, min_size=1, max_size=60))
def test_local_timestamp_parsing(spark, values):
    from tablecraft.functions import local_timestamp

    df = spark.createDataFrame([(v,) for v in values], "t string")
    for row in df.select("t", local_timestamp("t").cast("string").alias("ts")).collect():
        assert row["ts"] == py_local_timestamp(row["t"]), row


MESSAGE_TIMEISH = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, f, sep, z: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{f}{z}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61),
        st.integers(0, 61), st.sampled_from(["", ".000", ".5", ".123456"]), st.sampled_from([" ", "T", "t", "_"]),
        st.sampled_from(["", "Z", "z", "+00:00"]),
    ),
    st.text(alphabet="0123456789-: TZ.", max_size=24),
)


def py_message_timestamp(text):
    """``YYYY-MM-DD HH:MM:SS`` with ``T`` or space, optional fraction and ``Z``, as text, else None."""
    import datetime as dt

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?", text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.rstrip("Z").replace("T", " "))
    except ValueError:
        return None
    out = value.isoformat(sep=" ", timespec="seconds")
    if value.microsecond:
        out += "." + f"{value.microsecond:06d}".rstrip("0")
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(MESSAGE_TIMEISH, min_size=1, max_size=60))
def test_message_timestamp_parsing(spark, values):
    from tablecraft.functions import message_timestamp

    df = spark.createDataFrame([(v,) for v in values], "t string")
    for row in df.select("t", message_timestamp("t").cast("string").alias("ts")).collect():
        assert row["ts"] == py_message_timestamp(row["t"]), row


def test_only_decimal_text_is_a_number(spark):
    from tablecraft.functions import text_double

    cells = {"12.5f": None, "12.5d": None, "0x1p3": None, "NaN": None, "Infinity": None, "1e3": 1000.0, " 2.5 ": 2.5, " ": None, "1e999": None}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r[0]: r[1] for r in df.select("c", text_double("c")).collect()} == cells
