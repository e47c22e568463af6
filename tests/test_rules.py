"""Business rules on small made-up values, including boundaries, NULLs and odd text."""

import datetime as dt

from pyspark.sql import functions as F

from shelfline.functions import rules as R


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_mask_email(spark):
    # Made-up addresses, including malformed ones.
    values = ["somchai@example.test", "a@x.test", "no-at-sign", "@@", "  A@B", "x@y@z", None, "สมชาย@ตัวอย่าง.ไทย"]
    got = [r[0] for r in one_column(spark, values).select(R.mask_email("v")).collect()]
    assert got == ["som***@example.test", "a@x***@x.test", None, "@@***@", "  A***@B", "x@y***@y", None, "สมช***@ตัวอย่าง.ไทย"]


def test_mask_phone(spark):
    # Made-up phone numbers, including truncated ones.
    values = ["0812345678", "+66 81 234 5678", "12", "1", None]
    got = [r[0] for r in one_column(spark, values).select(R.mask_phone("v")).collect()]
    assert got == ["081-***-5678", "+66-***-5678", "12-***-12", "1-***-1", None]


def test_tenure_boundaries(spark):
    got = [r[0] for r in one_column(spark, [-5, 30, 31, 365, 366, None], "int").select(R.tenure_label("v")).collect()]
    assert got == ["New", "New", "Active", "Active", "Established", "Established"]


def test_time_of_day_boundaries(spark):
    hours = [5, 6, 11, 12, 17, 18, 22, 23, None]
    got = [r[0] for r in one_column(spark, hours, "int").select(R.time_of_day("v")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_stock_status_boundaries(spark):
    rows = [(0, 5, 100), (-3, 5, 100), (5, 5, 100), (90, 5, 100), (89, 5, 100), (None, 5, 100), (50, None, 100), (95, 5, None)]
    df = spark.createDataFrame(rows, "s long, r long, m long")
    got = [x[0] for x in df.select(R.stock_status("s", "r", "m")).collect()]
    assert got == ["Out of Stock", "Out of Stock", "Needs Reorder", "Overstocked", "Normal", "Normal", "Normal", "Normal"]


def test_sunday_week_matches_calendar_rule(spark):
    start, days = dt.date(2020, 1, 1), 366 * 11
    df = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in df.select("d", R.sunday_week("d").alias("w")).collect()}
    for d, w in got.items():
        assert w == int(d.strftime("%U")), d


def test_holidays(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 4, 14), dt.date(2023, 12, 31), dt.date(2024, 4, 16), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(R.is_holiday("d", ["01-01", "04-13", "04-14", "04-15", "05-01", "12-31"])).collect()]
    assert got == [True, True, True, False, False]


def test_surrogate_key_separates_tuples(spark):
    rows = [("a-b", "c"), ("a", "b-c"), (None, "c"), ("null", "c"), ("", "c"), ('a"', "c")]
    df = spark.createDataFrame(rows, "x string, y string")
    keys = [r[0] for r in df.select(R.surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == len(rows)
    assert all(len(k) == 32 and k == k.lower() for k in keys)


def test_surrogate_key_prices_by_value(spark):
    df = spark.createDataFrame([(1, "100"), (2, "100.00"), (3, "100.5")], "i int, p string").select(
        "i", F.col("p").cast("decimal(18,2)").alias("p")
    )
    keys = [r[0] for r in df.orderBy("i").select(R.surrogate_key("p")).collect()]
    assert keys[0] == keys[1] != keys[2]
