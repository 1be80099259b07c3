import datetime as dt

from pyspark.sql import functions as F

from cirrus.functions import parse_event_time, strip_blank


def test_event_time_shapes(spark):
    cases = [
        ("2024-03-01T23:30:00.9-05:00", dt.datetime(2024, 3, 1, 23, 30, 0)),
        ("2024-03-01T23:30:00Z", dt.datetime(2024, 3, 1, 23, 30, 0)),
        ("2024-03-01 23:30:00", dt.datetime(2024, 3, 1, 23, 30, 0)),
        ("2024-03-01T23:30:59.123456789+02:00", dt.datetime(2024, 3, 1, 23, 30, 59)),
        ("20240305T081500Z", dt.datetime(2024, 3, 5, 8, 15, 0)),
        ("20240305T081500", dt.datetime(2024, 3, 5, 8, 15, 0)),
        ("2024", None),
        ("", None),
        (None, None),
        ("junk", None),
        ("2024-02-30T00:00:00Z", None),
        ("2024-03-01T24:00:00Z", None),
        ("2024-03-01T23:30:00.1234567890Z", None),
        ("2024-03-01T23:30:00\n", None),
        (" 2024-03-01T23:30:00", None),
        ("2024-03-01T23:30:00+0500", None),
    ]
    df = spark.createDataFrame(cases, "s string, expected timestamp_ntz")
    got = df.select("s", "expected", parse_event_time(F.col("s")).alias("t")).collect()
    for r in got:
        assert r.t == r.expected, r.s


def test_strip_blank_unicode(spark):
    df = spark.createDataFrame(
        [("\tKim \n",), ("  bob ",), ("  ",), ("",), (None,), ("a b",)], "u string"
    )
    got = [r[0] for r in df.select(strip_blank(F.col("u"))).collect()]
    assert got == ["Kim", "bob", None, None, None, "a b"]


def test_strip_blank_every_white_space_character(spark):
    from cirrus.functions.text import WHITE_SPACE_CHARS

    assert len(WHITE_SPACE_CHARS) == 25
    values = [(f"{w}x{w}",) for w in WHITE_SPACE_CHARS] + [("\u00a0\u3000",), ("\u200bx",)]
    df = spark.createDataFrame(values, "u string")
    got = [r[0] for r in df.select(strip_blank(F.col("u"))).collect()]
    assert got == ["x"] * 25 + [None, "\u200bx"]


def test_recommended_session_settings(spark):
    from cirrus.session import RECOMMENDED_CONF

    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
