"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_dir


def stored(table: DataFrame, purpose: str, made: list[str] | None = None) -> DataFrame:
    """Write a table to the shared work folder and read it back; ``made`` gets its path.

    What follows starts from the files, so a lost executor costs no earlier
    step, and Spark knows the table's true size when it plans joins.
    """
    spark = table.sparkSession
    path = new_run_dir(spark, purpose)
    if made is not None:
        made.append(path)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete tables that ``stored`` wrote in this run and that no result reads any more."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while made:
        path = jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(conf).delete(path, True)
