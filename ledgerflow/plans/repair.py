"""Repair of the normalized layer: after an interrupted write, and after edits of raw tables.

An interrupted append can leave exact copies of fact rows. The repair
groups rows by all their columns (NULLs equal), writes every distinct row
once as the new normalized layer, and reports fact keys
(table, column, metric) that are held by two or more *different* rows, since
those are not copies and need a person to decide.

Runs that normalize only add tables. Where archived raw tables were edited
since, ``renormalize_archive`` replaces what is stored of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import facts as fact_ops
from ledgerflow.operators import normalize
from ledgerflow.plans.store import Warehouse
from ledgerflow.sources import tables as S

NORMALIZED = "normalized"

REPAIRED = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_dropped", T.LongType()),
    T.StructField("rows_added", T.LongType()),
])


def repair_facts(spark: SparkSession, warehouse: Warehouse, stored: DataFrame) -> DataFrame:
    """Rewrite the facts without repeated rows; returns rows with copy counts."""
    copies = fact_ops.fact_copies(stored).checkpoint(eager=True)
    layer = warehouse.table(NORMALIZED, "statement_facts", S.STATEMENT_FACTS,
                            partition_by=["filing_year"])
    layer.replace(copies.drop("n_copies").withColumn("filing_year", F.year("filing_date")))
    conflicts = warehouse.table(NORMALIZED, "fact_conflicts", fact_ops.fact_conflicts(copies).schema)
    conflicts.replace(fact_ops.fact_conflicts(copies))
    return fact_ops.dedupe_summary(copies)


def renormalize_archive(spark: SparkSession, warehouse: Warehouse, archived: DataFrame,
                        stored: DataFrame) -> DataFrame:
    """Replace the facts of all archived tables by what these give today; returns the whole layer.

    Tables that are not archived keep their rows, repeated ones once. The
    table ``repaired_tables`` names the tables that change. It is written
    first and the layer last, as one new version: a run that stops in between
    has changed no fact, and the next one does the whole repair.
    """
    columns = normalize.FACT_COLUMNS
    n_rows = stored.count() + archived.count()
    stored = stored.select(*columns)
    kept = (normalize.dealt(stored, n_rows, "table_name")
            .join(archived.select("table_name").distinct(), "table_name", "left_anti").select(*columns).distinct())
    facts = kept.unionByName(normalize.normalize_cells(archived).select(*columns)).checkpoint(eager=True)
    both = stored.withColumn("change", F.lit(-1)).unionByName(facts.withColumn("change", F.lit(1)))
    sides = (normalize.dealt(both, n_rows, "table_name")
             .groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0"))
    changes = sides.groupBy("table_name").agg(F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rows_dropped"),
                                              F.sum(F.greatest("change", F.lit(0))).alias("rows_added"))
    warehouse.table(NORMALIZED, "repaired_tables", REPAIRED).replace(changes)
    layer = warehouse.table(NORMALIZED, "statement_facts", S.STATEMENT_FACTS, partition_by=["filing_year"])
    layer.replace(facts.withColumn("filing_year", F.year("filing_date")))
    return layer.read()
