import datetime

from pyspark.sql import functions as F

from soundframe.functions import decade_of, keyed_fraction, nan_to_null, parse_day, parse_decimal, parse_flag


def test_day_parsing_is_strict(spark):
    texts = ["1999", "1999-1-5", "1999-02-30", "1999-02-28", " 1999-02-28", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [None, None, None, datetime.date(1999, 2, 28), None, None, None]


def test_decimal_and_flag_parsing(spark):
    texts = ["9.5", " 100.0 ", "20.125", "", "n/a", None, "1d", "NaN", "1.0", "0.0", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_decimal("t").alias("d"), parse_flag("t").alias("f")).collect()
    assert [r.d for r in rows] == [9.5, 100.0, 20.125, None, None, None, None, None, 1.0, 0.0, None]
    assert [r.f for r in rows] == [0, 0, 0, None, None, None, None, None, 1, 0, None]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 0.5, None]


def test_decade_rounds_half_up(spark):
    days = [datetime.date(y, 6, 1) for y in (1964, 1965, 1974, 1975)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(decade_of("d")).collect()] == [1960, 1970, 1970, 1980]


def test_keyed_sample_is_fixed_by_key(spark):
    keys = spark.range(10000).withColumnRenamed("id", "row_id")
    sample = keys.where(keyed_fraction(42, "row_id") < 0.2)
    row = sample.agg(F.count("*"), F.sum("row_id")).first()
    assert (row[0], row[1]) == (1987, 10144194)
    again = keys.repartition(7).where(keyed_fraction(42, "row_id") < 0.2)
    assert again.agg(F.sum("row_id")).first()[0] == 10144194
