import datetime as dt

from pyspark.sql import functions as F

from tillcast.functions.dates import calendar_columns, month_end, parse_order_ts, week_end
from tillcast.spec import DEFAULT_HOLIDAYS


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_order_ts(F.col("t"))).collect()]


def test_parse_accepts_both_layouts(spark):
    got = _parse(spark, ["7/4/2004 0:00", "12/25/2004 23:59", "2004-10-25 14:51:00", "02/29/2004 9:05"])
    assert got == [dt.datetime(2004, 7, 4), dt.datetime(2004, 12, 25, 23, 59),
                   dt.datetime(2004, 10, 25, 14, 51), dt.datetime(2004, 2, 29, 9, 5)]


def test_parse_rejects_bad_text(spark):
    bad = [None, "", "TBD", "n/a", "31/13/2004 0:00", "00/00/0000 0:00", " 7/4/2004 0:00", "7/4/2004 0:00 ",
           "7/4/2004 0:00\n", "2/30/2004 0:00", "2004-10-25 00:00:60", "2004-10-25T00:00:00", "7/4/2004 24:00",
           "2004-1-5 00:00:00", "7/4/04 0:00"]
    assert _parse(spark, bad) == [None] * len(bad)


def test_calendar_fixture(spark):
    rows = [("2003-07-04 00:00:00",), ("2004-02-29 23:59:00",), ("2004-07-04 00:00:00",),
            ("2004-12-25 00:00:00",), ("2004-12-25 09:30:00",), ("2006-12-25 00:00:00",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(parse_order_ts(F.col("t")).alias("ts"))
    cols = calendar_columns(F.col("ts"), DEFAULT_HOLIDAYS)
    got = df.select(cols["day_of_week"], cols["quarter"], cols["is_weekend"], cols["is_holiday"],
                    week_end(F.col("ts")), month_end(F.col("ts"))).collect()
    d = dt.date
    want = [(4, 3, 0, 1, d(2003, 7, 6), d(2003, 7, 31)),
            (6, 1, 1, 0, d(2004, 2, 29), d(2004, 2, 29)),
            (6, 3, 1, 1, d(2004, 7, 4), d(2004, 7, 31)),
            (5, 4, 1, 1, d(2004, 12, 26), d(2004, 12, 31)),
            (5, 4, 1, 0, d(2004, 12, 26), d(2004, 12, 31)),
            (0, 4, 0, 0, d(2006, 12, 31), d(2006, 12, 31)),
            (None, None, 0, 0, None, None)]
    assert [tuple(r) for r in got] == want
