"""SQL questions over the stored tables, with values bound and never pasted in."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import open_layers

METRIC_LOOKUP = """
SELECT DISTINCT f.table_name, f.col_pos, f.metric, f.cik, l.company_name, f.filing_number, f.filing_date,
       f.date, f.duration_months, f.value, a.raw_text, l.document_link_html
FROM statement_facts f
LEFT JOIN filing_list l ON l.filing_number = f.filing_number
LEFT JOIN archived_cells a
       ON a.table_name = f.table_name AND a.row_pos = f.row_pos AND a.col_pos = f.col_pos
WHERE {conditions}
"""


def ask(spark: SparkSession, root: str, question: str, values: dict | None = None) -> DataFrame:
    """Run SQL over the tables of ``root``, which it names like ``statement_facts``.

    ``values`` are bound to the markers of the same names (``:name``).
    """
    open_layers(spark, root)
    return spark.sql(question, args=values or {})


def metric_lookup(spark: SparkSession, root: str, metrics: Sequence[str], ciks: Sequence[int] | None = None,
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Facts of the metrics with the text they were read from and their filing.

    Without ``ciks`` all companies count. Facts without a date are left out
    once either bound is given.
    """
    values: dict = {}

    def one_of(column: str, choices: Sequence) -> str:
        markers = {f"{column}_{i}": choice for i, choice in enumerate(choices)}
        values.update(markers)
        return f"f.{column} IN ({', '.join(':' + m for m in markers) or 'NULL'})"

    conditions = [one_of("metric", metrics)]
    if ciks is not None:
        conditions.append(one_of("cik", ciks))
    for name, bound, compare in (("start", start, ">="), ("end", end, "<=")):
        if bound is not None:
            values[f"{name}_date"] = bound
            conditions.append(f"f.date {compare} :{name}_date")
    return ask(spark, root, METRIC_LOOKUP.format(conditions=" AND ".join(conditions)), values)
