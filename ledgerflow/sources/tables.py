"""Explicit schemas and readers for the stored tables.

Every table is read with its declared schema, so a job never depends on
schema inference and Parquet can prune columns and push filters down.
A table root is a folder holding ``<name>.parquet`` (a file or a folder of
part files) for each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AMOUNT = T.DecimalType(28, 6)

RUN_SCOPE = T.StructType([
    T.StructField("cik", T.LongType()),
    T.StructField("filing_type", T.StringType()),
])

LANDED_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FILING_LIST = T.StructType([
    T.StructField("filing_number", T.LongType()),
    T.StructField("account_number", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("filing_type", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("document_link_html", T.StringType()),
    T.StructField("filing_number_link", T.StringType()),
    T.StructField("interactive_dash_link", T.StringType()),
    T.StructField("summary_link_xml", T.StringType()),
    T.StructField("accession", T.StringType()),
])

REPORT_LINKS = T.StructType([
    T.StructField("filing_number", T.LongType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("report_url", T.StringType()),
    T.StructField("report_pos", T.IntegerType()),
])

REPORT_CELLS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("filing_number", T.LongType()),
    T.StructField("filing_type", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("col_pos", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("raw_text", T.StringType()),
])

STATEMENT_FACTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("filing_number", T.LongType()),
    T.StructField("filing_type", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("col_pos", T.IntegerType()),
    T.StructField("period_label", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("duration_months", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("value", AMOUNT),
    T.StructField("signed_value", AMOUNT),
    T.StructField("value_type", T.StringType()),
])

SEGMENT_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("cik", T.LongType()),
    T.StructField("filing_number", T.LongType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("content", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REJECTS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS = {
    "run_scope": RUN_SCOPE,
    "landed_pages": LANDED_PAGES,
    "filing_list": FILING_LIST,
    "individual_report_links": REPORT_LINKS,
    "report_cells": REPORT_CELLS,
    "archived_cells": REPORT_CELLS,
    "segment_pages": SEGMENT_PAGES,
    "statement_facts": STATEMENT_FACTS,
}


def table_path(root: str, name: str) -> str:
    return root.rstrip("/") + f"/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def open_layers(spark: SparkSession, root: str) -> None:
    """Make every stored table of ``root`` readable by its name in SQL.

    The names are temporary views of the session; opening another root
    points them there, without changing queries made before.
    """
    for name in SCHEMAS:
        read_table(spark, root, name).createOrReplaceTempView(name)


class FilingTables:
    """Lazy access to the tables of one table root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def run_scope(self) -> DataFrame:
        return self.read("run_scope")

    @property
    def landed_pages(self) -> DataFrame:
        return self.read("landed_pages")

    @property
    def filing_list(self) -> DataFrame:
        return self.read("filing_list")

    @property
    def report_links(self) -> DataFrame:
        return self.read("individual_report_links")

    @property
    def report_cells(self) -> DataFrame:
        return self.read("report_cells")

    @property
    def archived_cells(self) -> DataFrame:
        return self.read("archived_cells")

    @property
    def segment_pages(self) -> DataFrame:
        return self.read("segment_pages")

    @property
    def statement_facts(self) -> DataFrame:
        return self.read("statement_facts")
