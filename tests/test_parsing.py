import datetime as dt

from pyspark.sql import functions as F

from haulpath.functions import to_date_text, to_double, to_int, to_timestamp_text


def test_numbers_dates_and_times_from_text(spark):
    rows = [
        (" 12.5 ", "12,450", "2", "2025-06-15 20:30:00.000", "2025-06-15"),
        ("0", "", "2.5", "06/15/2025 20:30", "2025-02-30"),
        ("0.0", None, " 7 ", "2025-06-15T20:30:01", "bad"),
        ("NaN", "1e5", "x", "2025-02-30 10:00:00", None),
        ("-.5", "+3.", "99999999999", "\t2025-01-01 00:00:00 ", " 2025-01-01 "),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, t string, d string")
    out = df.select(
        to_double("a").alias("a"), to_double("b").alias("b"), to_int("c").alias("c"),
        to_timestamp_text("t").alias("t"), to_date_text("d").alias("d"),
    ).collect()
    assert [r.a for r in out] == [12.5, 0.0, 0.0, None, -0.5]
    assert [r.b for r in out] == [None, None, None, None, 3.0]
    assert [r.c for r in out] == [2, None, 7, None, None]
    assert [r.t for r in out] == [
        dt.datetime(2025, 6, 15, 20, 30), None, dt.datetime(2025, 6, 15, 20, 30, 1), None, dt.datetime(2025, 1, 1),
    ]
    assert [r.d for r in out] == [dt.date(2025, 6, 15), None, None, None, dt.date(2025, 1, 1)]


def test_case_insensitive_contains_keeps_null_unknown(spark):
    from haulpath.functions import icontains, not_icontains

    df = spark.createDataFrame([("yard RTN",), (None,), ("plain",)], "po string")
    out = df.select(icontains("po", "rtn").alias("has"), not_icontains("po", "rtn").alias("lacks")).collect()
    assert [(r.has, r.lacks) for r in out] == [(True, False), (None, None), (False, True)]
    assert df.filter(F.expr("NOT contains(lower(po), 'rtn')")).count() == 1
