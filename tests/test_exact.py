"""Exact rates and means round half-up once, unlike double division."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from finguard.functions.exact import exact_mean, pct, ratio_at_least


def test_pct_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 0), (1, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [14.38, None, 33.33, 66.67]


def test_mean_of_many_small_values_rounds_once(spark):
    values = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(values, T.StructType([T.StructField("x", T.DecimalType(8, 2))]))
    assert df.agg(exact_mean("x", 2, 2)).first()[0] == Decimal("0.00")
    assert df.agg(exact_mean("x", 6, 2)).first()[0] == Decimal("0.005000")  # 0.00499975 -> 0.005000
    assert df.agg(exact_mean("x", 7, 2)).first()[0] == Decimal("0.0049998")


def test_mean_of_negative_values_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "x decimal(8,2)")
    assert df.agg(exact_mean("x", 2, 2)).first()[0] == Decimal("-0.01")


def test_mean_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "x decimal(8,2)")
    assert df.agg(exact_mean("x", 2, 2)).first()[0] is None


def test_ratio_bands_use_exact_ratios(spark):
    df = spark.createDataFrame([(4999, 25000), (5000, 25000), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_at_least("n", "d", 20, 100)).collect()]
    assert got == [False, True, None]
    assert [r[0] for r in df.select(pct("n", "d")).collect()][0] == 20.0
    assert df.select(F.lit(1)).count() == 3
