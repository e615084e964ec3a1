import datetime
from blotter.functions.calendar import (day_decade, day_part, parse_wallclock, round_to_day,
                                        weekday_number, weekend_flag)


def test_parse_wallclock_strict(spark):
    texts = ["2015-05-13 11:59:59", "not a date", "", None, "2011-02-30 10:15:00", "2012-07-04 25:10:00",
             "2008-06-11T09:30:00", "2016-02-29 00:00:60", "2015-4-28 23:02:00", "2015-05-13 12:00:00 ", "2015-05-13 12:00:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_wallclock("d")).collect()]
    assert got[0] == datetime.datetime(2015, 5, 13, 11, 59, 59)
    assert got[1:] == [None] * (len(texts) - 1)


def test_round_to_day(spark):
    df = spark.createDataFrame([("2015-05-13 11:59:59",), ("2015-05-13 12:00:00",)], "d string")
    got = [r[0] for r in df.select(round_to_day(parse_wallclock("d"))).collect()]
    assert got == [datetime.date(2015, 5, 13), datetime.date(2015, 5, 14)]


def test_weekend_and_weekday_number(spark):
    df = spark.createDataFrame([("Thursday",), ("Friday",), ("Sunday",), ("Funday",), (None,)], "d string")
    rows = df.select(weekend_flag("d"), weekday_number("d")).collect()
    assert [r[0] for r in rows] == ["Weekday", "Weekend", "Weekend", "Weekday", "Weekday"]
    assert [r[1] for r in rows] == [4, 5, 7, None, None]


def test_day_part_and_decade(spark):
    df = spark.createDataFrame([(h, d) for h, d in [(4, 9), (5, 10), (9, 29), (13, 30), (18, 31), (None, None)]],
                               "h int, d int")
    rows = df.select(day_part("h"), day_decade("d")).collect()
    assert [r[0] for r in rows] == ["NIGHT", "PRE-JOB", "MORNING", "AFTERNOON", "EVENING", None]
    assert [r[1] for r in rows] == [0, 1, 2, 3, 3, None]
