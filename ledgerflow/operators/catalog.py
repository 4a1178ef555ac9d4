"""Catalog of the statement tables held in each layer.

The raw layer (``report_cells``) and the normalized layer
(``statement_facts``) are long tables; a "table" is the set of rows sharing a
``table_name``. The catalog is always rebuilt from the data itself, so it can
never disagree with what is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import BALANCE, CASH_FLOWS, INCOME, statement_kind, statement_table_name


def list_tables(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per (layer, table) with owner, size and period axis."""
    raw = (cells.groupBy("table_name")
           .agg(F.max("cik").alias("cik"), F.max("filing_number").alias("filing_number"),
                F.count_distinct("row_pos").cast("int").alias("n_rows"),
                F.count_distinct("col_pos").cast("int").alias("n_cols"))
           .select(F.lit("raw").alias("layer"), "table_name", "cik", "filing_number",
                   "n_rows", "n_cols", F.lit(None).cast("string").alias("axis")))
    norm = (facts.groupBy("table_name")
            .agg(F.max("cik").alias("cik"), F.max("filing_number").alias("filing_number"),
                 F.count_distinct("col_pos").cast("int").alias("n_rows"),
                 F.count_distinct("metric").cast("int").alias("n_cols"),
                 F.max("date").alias("any_date"))
            .select(F.lit("normalized").alias("layer"), "table_name", "cik", "filing_number",
                    "n_rows", "n_cols",
                    F.when(F.col("any_date").isNull(), F.lit("name")).otherwise(F.lit("date"))
                    .alias("axis")))
    return raw.unionByName(norm)


def describe_tables(facts: DataFrame) -> DataFrame:
    """Schema listing of every normalized table: axis column, then metrics."""
    axis = (facts.groupBy("table_name").agg(F.max("date").alias("any_date"))
            .select("table_name", F.lit(0).alias("cid"),
                    F.when(F.col("any_date").isNull(), F.lit("name")).otherwise(F.lit("date"))
                    .alias("name"),
                    F.when(F.col("any_date").isNull(), F.lit("text")).otherwise(F.lit("date"))
                    .alias("type")))
    metrics = (facts.groupBy("table_name", "metric")
               .agg(F.min("row_pos").alias("first_row"), F.max("value_type").alias("type")))
    order = Window.partitionBy("table_name").orderBy("first_row", "metric")
    listed = metrics.select("table_name", F.row_number().over(order).cast("int").alias("cid"),
                            F.col("metric").alias("name"), "type")
    return axis.unionByName(listed)


def missing_tables(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw tables that have no normalized counterpart (exact name match)."""
    raw = cells.select("table_name").distinct()
    norm = facts.select("table_name").distinct()
    return raw.join(norm, "table_name", "left_anti")


def statement_coverage(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """For each filing in either layer, which core statements it holds."""
    def per_filing(df: DataFrame, layer: str) -> DataFrame:
        kind = statement_kind(F.col("short_name"))
        return (df.groupBy("filing_number")
                .agg(F.max("cik").alias("cik"), F.max("filing_type").alias("filing_type"),
                     F.max("filing_date").alias("filing_date"),
                     F.max(kind == INCOME).alias("has_income"),
                     F.max(kind == CASH_FLOWS).alias("has_cash_flows"),
                     F.max(kind == BALANCE).alias("has_balance"))
                .withColumn("in_raw", F.lit(layer == "raw"))
                .withColumn("in_norm", F.lit(layer == "normalized")))
    both = per_filing(cells, "raw").unionByName(per_filing(facts, "normalized"))
    merged = (both.groupBy("filing_number")
              .agg(F.max("cik").alias("cik"), F.max("filing_type").alias("filing_type"),
                   F.max("filing_date").alias("filing_date"),
                   F.max("has_income").alias("has_income"),
                   F.max("has_cash_flows").alias("has_cash_flows"),
                   F.max("has_balance").alias("has_balance"),
                   F.max("in_raw").alias("in_raw"), F.max("in_norm").alias("in_norm")))
    layer = (F.when(F.col("in_raw") & F.col("in_norm"), F.lit("both"))
             .when(F.col("in_raw"), F.lit("raw")).otherwise(F.lit("normalized")))
    return merged.select("filing_number", "cik", "filing_type", "filing_date", "has_income",
                         "has_cash_flows", "has_balance", layer.alias("layer"))


def _name_fragments(name: Column, filing_number: Column) -> Column:
    """Every substring of a lower-cased table name that ends with ``_<filing>``.

    The pattern of a report's link (short name, ``_``, filing number) can only
    occur in a table name as such a substring, so looking for patterns becomes
    a match of equal keys. A name of length L has at most L of them per
    occurrence of its filing number.
    """
    lower = F.lower(name)
    tail = F.concat(F.lit("_"), filing_number.cast("string"))
    at = F.filter(F.sequence(F.lit(1), F.greatest(F.length(lower), F.lit(1))),
                  lambda i: F.substring(lower, i, F.length(tail)) == tail)
    return F.flatten(F.transform(at, lambda i: F.transform(
        F.sequence(F.lit(1), i), lambda start: F.substring(lower, start, i + F.length(tail) - start))))


def reference_table(cells: DataFrame, filings: DataFrame, links: DataFrame) -> DataFrame:
    """One row per raw table naming its company, filing and report link.

    The link is the filing's report whose derived table name equals the
    table's name; failing that, the first report whose short name (spaces as
    ``_``) followed by ``_`` and the filing number occurs in the table name,
    ignoring case.

    Tables and links go through the plan as one listing, so each stored table
    is read once. They meet where they share a name of their filing, first
    the derived name and then, for tables still without a link, a fragment.
    No table is ever paired with all the reports of its filing.
    """
    listing = cells.select("table_name", "filing_number").distinct().unionByName(
        links.select("filing_number", "report_pos", "short_name", "report_url"), allowMissingColumns=True)
    known = listing.join(filings.select("filing_number", "company_name", "filing_date", "cik", "filing_type"),
                         "filing_number", "inner")
    is_table = F.col("table_name").isNotNull()
    derived = statement_table_name(F.col("filing_type"), F.col("filing_date"), F.col("short_name"),
                                   F.col("filing_number"))
    pattern = F.lower(F.concat(F.replace(F.col("short_name"), F.lit(" "), F.lit("_")), F.lit("_"),
                               F.col("filing_number").cast("string")))
    first = lambda name: F.min("report").over(Window.partitionBy("filing_number", name))
    named = (known.withColumn("report", F.when(~is_table, F.struct("report_pos", "short_name", "report_url")))
             .withColumn("name", F.coalesce("table_name", derived)).withColumn("exact", first("name")))
    fragments = (F.when(~is_table, F.array(pattern))
                 .when(F.col("exact").isNull(), _name_fragments(F.col("table_name"), F.col("filing_number"))))
    met = named.withColumn("fragment", F.explode_outer(fragments)).withColumn("contained", first("fragment"))
    contained = F.when(F.col("fragment").isNotNull(), F.col("contained"))
    return (met.where(is_table).groupBy("table_name", "filing_number")
            .agg(F.min(F.coalesce("exact", contained)).alias("link"),
                 *[F.first(c).alias(c) for c in ("company_name", "filing_date", "cik", "filing_type")])
            .select("table_name", "link.short_name", "company_name", "filing_number", "filing_date",
                    "cik", "filing_type", "link.report_url"))
