"""Column helpers against brute-force Python versions on built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from dunning.functions import columns as C


def _weekdays(a, b):
    if a is None or b is None:
        return None
    lo, hi = min(a, b), max(a, b)
    return sum(1 for i in range((hi - lo).days + 1) if (lo + dt.timedelta(days=i)).weekday() < 5)


def test_business_days_cases(spark):
    d = dt.date
    rows = [
        (d(2025, 5, 14), d(2025, 6, 15), 23),
        (d(2025, 6, 15), d(2025, 5, 14), 23),  # reversed dates are swapped
        (d(2025, 6, 14), d(2025, 6, 15), 0),  # Saturday to Sunday
        (d(2025, 6, 16), d(2025, 6, 16), 1),  # same weekday
        (d(2025, 6, 16), None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "a date, b date, want bigint")
    got = df.select(C.business_days("a", "b").alias("n"), "want").collect()
    assert [r.n for r in got] == [r.want for r in got]


def test_business_days_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(2024, 12, 20)
    rows = [(base + dt.timedelta(days=rng.randint(0, 400)), base + dt.timedelta(days=rng.randint(0, 400))) for _ in range(400)]
    df = spark.createDataFrame(rows, "a date, b date")
    for r in df.select("a", "b", C.business_days("a", "b").alias("n")).collect():
        assert r.n == _weekdays(r.a, r.b)


def test_sunday_week_equals_strftime_u(spark):
    days = [dt.date(2019, 12, 25) + dt.timedelta(days=i) for i in range(900)]
    df = spark.createDataFrame([(x,) for x in days], "d date")
    for r in df.select("d", C.sunday_week("d").alias("w")).collect():
        assert r.w == int(r.d.strftime("%U"))


def test_week_of_month_and_weekend(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 1),), (dt.date(2025, 3, 31),)], "d date")
    got = df.select(C.week_of_month("d").alias("w"), C.is_weekend("d").alias("we"), C.english_weekday("d").alias("n")).collect()
    assert (got[0].w, got[0].we, got[0].n) == (1, True, "Sunday")
    assert (got[1].w, got[1].we, got[1].n) == (6, False, "Monday")


def test_customer_id_accepts_only_signed_digit_runs(spark):
    cases = [
        ("007", 7), ("+5", 5), ("-3", -3), ("12.0", None), ("1e5", None), ("", None), (None, None),
        ("SIN_DOC", None), ("N/A", None), (" 12", None), ("99999999999999999999", None), ("99999999", 99999999),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "doc string")
    got = [r.c for r in df.select(C.customer_id("doc").alias("c")).collect()]
    assert got == [b for _, b in cases]


def test_pct_is_null_on_zero_base(spark):
    df = spark.createDataFrame([(1, 3), (5, 0), (None, 2)], "a bigint, b bigint")
    assert [r.p for r in df.select(C.pct("a", "b").alias("p")).collect()] == [33.33, None, None]


def test_money_sum_is_order_independent(spark):
    vals = [0.1] * 10 + [1e-10, 123456.789, -0.3]
    a = spark.createDataFrame([(v,) for v in vals], "x double").agg(C.money_sum("x")).first()[0]
    b = spark.createDataFrame([(v,) for v in reversed(vals)], "x double").repartition(3).agg(C.money_sum("x")).first()[0]
    assert a == b


def test_day_range_is_a_pushable_timestamp_range(spark, small):
    df = spark.read.parquet(f"{small}/gestiones_bot.parquet").where(C.day_range("date", dt.date(2025, 6, 7), dt.date(2025, 6, 7)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date" in plan and "LessThan(date" in plan
    assert df.where(F.to_date("date") != F.lit(dt.date(2025, 6, 7))).count() == 0


def test_very_large_amounts_are_added_as_doubles(spark):
    from dunning.functions.columns import money_sum

    rows = spark.createDataFrame([("a", 1e30), ("a", 2.5), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, v double")
    assert {r.k: r.s for r in rows.groupBy("k").agg(money_sum("v").alias("s")).collect()} == {"a": 1e30, "b": 0.3, "c": None}


def test_minutes_sort_by_time_in_a_zone_that_skips_an_hour(spark):
    from dunning.functions.columns import minute_of

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2025-03-09 02:30:00'), (TIMESTAMP_NTZ'2025-03-09 03:10:00') AS t(ts)")
        assert [r[0] for r in df.select(minute_of("ts")).collect()] == ["2025-03-09 02:30", "2025-03-09 03:10"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
