"""Column expressions on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import amounts, text


def one_column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_metric_slug(spark):
    labels = ["Depreciation of $1,250 and $1,180", "Gain(loss)", "Café sales:", None, "  ",
              "Revenue:", "Net income (loss)"]
    df = one_column(spark, labels).select(
        text.metric_slug(text.clean_label(F.col("x"))).alias("slug"))
    assert [r.slug for r in df.collect()] == [
        "depreciation_of_1_250_and_1_180", "gainloss", "café_sales", "none", "none",
        "revenue", "net_income_loss"]


def test_metric_slug_nothing_left_is_unnamed(spark):
    df = one_column(spark, ["--"]).select(text.metric_slug(F.col("x")).alias("s"))
    assert df.first().s == "unnamed"


def test_clean_short_name(spark):
    df = one_column(spark, ["Stockholders' Equity (Details)", " BALANCE SHEETS (Parenthetical)",
                            None]).select(text.clean_short_name(F.col("x")).alias("s"))
    assert [r.s for r in df.collect()] == ["Stockholders Equity Details",
                                           " BALANCE SHEETS Parenthetical", None]


def test_statement_table_name(spark):
    df = spark.createDataFrame([("10-K", dt.date(2021, 7, 29), "INCOME STATEMENTS", 11234521000042)],
                               "t string, d date, s string, n long")
    name = df.select(text.statement_table_name(F.col("t"), F.col("d"), F.col("s"), F.col("n"))
                     .alias("name")).first().name
    assert name == "10_K2021_07_29_INCOME_STATEMENTS_11234521000042"


def test_html_text_decodes_and_trims(spark):
    df = one_column(spark, ["&nbsp;ACME &amp; SONS <b>CORP</b> ", "<td>\n10-K\n</td>"])
    got = [r.t for r in df.select(text.html_text(F.col("x")).alias("t")).collect()]
    assert got == ["ACME & SONS CORP", "10-K"]


def test_cell_amounts(spark):
    raw = ["$ 1,200", "(90)", "$ 2.24", "see note", None, " ", "1,234.9", "(1,234.9)", "—"]
    df = one_column(spark, raw).select(
        amounts.value_text(F.col("x")).alias("t"))
    df = df.withColumn("v", amounts.parse_amount(F.col("t")))
    df = df.select("t", "v", amounts.to_integer(F.col("v")).alias("i"))
    got = [(r.t, r.v, r.i) for r in df.collect()]
    assert got == [("1200", Decimal("1200.000000"), 1200), ("90", Decimal("90.000000"), 90),
                   ("2.24", Decimal("2.240000"), 2), ("see note", None, None),
                   (None, None, None), (None, None, None),
                   ("1234.9", Decimal("1234.900000"), 1234),
                   ("1234.9", Decimal("1234.900000"), 1234), ("—", None, None)]


def test_signed_amount(spark):
    df = one_column(spark, ["(20)", "20"])
    df = df.select(amounts.signed_amount(
        F.col("x"), amounts.parse_amount(amounts.value_text(F.col("x")))).alias("s"))
    assert [r.s for r in df.collect()] == [Decimal("-20.000000"), Decimal("20.000000")]


def test_half_away_rounding(spark):
    df = spark.createDataFrame([(1.5,), (-1.5,), (2.4999,), (-0.5,), (0.0,)], "x double")
    got = [r.r for r in df.select(amounts.half_away(F.col("x")).alias("r")).collect()]
    assert got == [2.0, -2.0, 2.0, -1.0, 0.0]


def test_scaled_ratio_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(56.0, 280.0), (1.0, 0.0), (1.0, None)], "n double, d double")
    got = [r.r for r in df.select(
        (amounts.scaled_ratio(F.col("n"), F.col("d"), 10000.0) / 100).alias("r")).collect()]
    assert got == [20.0, None, None]
