"""The normalization job: raw statement tables to typed long facts.

Only raw tables that the normalized layer does not hold yet are processed
(an anti-join on ``table_name``), so a rerun adds nothing. New facts are
appended partitioned by filing year; the filing list and report links are
copied into the normalized layer, replacing the previous copies; the
normalized catalog is rebuilt from the stored facts; and raw tables that
yield no facts are recorded as failures instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import catalog, normalize
from ledgerflow.plans import ingest
from ledgerflow.plans.ingest import CATALOG
from ledgerflow.plans.store import Warehouse
from ledgerflow.sources import tables as S

NORMALIZED = "normalized"

FAILURES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class NormalizedStore:
    def __init__(self, spark: SparkSession, warehouse: Warehouse, seed_facts: str | None = None):
        self.spark = spark
        self.facts = warehouse.table(NORMALIZED, "statement_facts", S.STATEMENT_FACTS,
                                     seed_facts, ["filing_year"])
        self.filing_list = warehouse.table(NORMALIZED, "filing_list", S.FILING_LIST)
        self.report_links = warehouse.table(NORMALIZED, "individual_report_links",
                                            S.REPORT_LINKS)
        self.catalog = warehouse.table(NORMALIZED, "table_catalog", CATALOG)
        self.failures = warehouse.table(NORMALIZED, "failures", FAILURES)


def failed_tables(cells: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Raw tables that produced no facts, with the likely reason."""
    shape = (cells.groupBy("table_name")
             .agg(F.max(F.col("col_pos") >= 1).alias("has_values"),
                  F.max(F.col("col_pos") == 0).alias("has_labels")))
    produced = new_facts.select("table_name").distinct()
    reason = (F.when(~F.col("has_labels"), F.lit("no_label_column"))
              .when(~F.col("has_values"), F.lit("no_value_columns"))
              .otherwise(F.lit("no_rows")))
    return (shape.join(produced, "table_name", "left_anti")
            .select("table_name", reason.alias("reason")))


def normalize_layer(spark: SparkSession, warehouse: Warehouse, cells: DataFrame,
                    filings_df: DataFrame, links: DataFrame,
                    seed_facts: str | None = None) -> DataFrame:
    """Append the facts of new raw tables; returns the rows added."""
    store = NormalizedStore(spark, warehouse, seed_facts)
    todo = normalize.new_tables_only(cells, store.facts.read())
    new_facts = normalize.normalize_cells(todo)
    # ``todo`` already excludes every stored table, so the append needs no
    # second anti-join against the facts; a failed write commits nothing.
    written = store.facts.append(new_facts.withColumn("filing_year", F.year("filing_date")))
    store.failures.append(failed_tables(todo, written), key=["table_name"])
    store.filing_list.replace(filings_df)
    store.report_links.replace(links)
    facts = store.facts.read()
    empty_cells = spark.createDataFrame([], S.REPORT_CELLS)
    store.catalog.replace(catalog.list_tables(empty_cells, facts)
                            .where(F.col("layer") == "normalized"))
    return written.drop("filing_year")


def full_build(spark: SparkSession, warehouse: Warehouse, scope: DataFrame, pages: DataFrame,
               seed_root: str | None = None) -> DataFrame:
    """From landed documents to normalized facts; returns the facts added.

    All reports of the selected filings are extracted, not only the newest.
    Documents that can't be read end up among the rejects, and tables without
    facts among the failures.
    """
    ingest.ingest(spark, warehouse, scope, pages, seed_root, ingest.RunOptions(top_k=None))
    raw = ingest.RawStore(spark, warehouse, seed_root)
    seed_facts = None if seed_root is None else S.table_path(seed_root, "statement_facts")
    return normalize_layer(spark, warehouse, raw.report_cells.read(), raw.filing_list.read(),
                           raw.report_links.read(), seed_facts)
