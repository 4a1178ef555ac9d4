"""Landed documents: reading them once per url, and their inventory.

``landed_pages`` keeps every fetch of a url; about one url in forty was
fetched again later, sometimes with altered content. Jobs read each url
once, from its earliest fetch. Which fetches those are is told from urls and
times alone, so that documents are read, and parsed, where they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

PAGE_COLUMNS = ["url", "kind", "cik", "content", "fetched_at"]


# Rows of (url, time) sent to every task. Beyond that many, Spark joins them
# with the documents by url.
MOST_SENT_FETCHES = 200_000


def earliest_row(rows: DataFrame) -> DataFrame:
    """One row per url: the one with the lowest ``fetched_at``."""
    rest = [c for c in rows.columns if c != "url"]
    return (rows.groupBy("url").agg(F.min_by(F.struct(*rest), F.col("fetched_at")).alias("p"))
            .select("url", "p.*"))


def _sent_if_few(fetches: DataFrame) -> DataFrame:
    """``fetches``, computed once and, if they are few, marked for broadcast."""
    checkpoint_root(fetches.sparkSession)
    known = fetches.checkpoint(eager=True)
    return F.broadcast(known) if known.count() <= MOST_SENT_FETCHES else known


def first_fetches(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` that are the earliest fetch of their url.

    No two fetches of a url have the same time. Only urls fetched again are
    looked up, and only urls and times are shuffled to find them.
    """
    again = (pages.groupBy("url").agg(F.min("fetched_at").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(F.col("url").alias("known_url"), "first"))
    superseded = (F.col("url") == F.col("known_url")) & (F.col("fetched_at") > F.col("first"))
    return pages.join(_sent_if_few(again), superseded, "left_anti")


def first_fetches_of(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """The earliest fetches of the given urls (a column ``url``), found the same way."""
    firsts = (pages.groupBy("url").agg(F.min("fetched_at").alias("fetched_at"))
              .join(urls.distinct(), "url", "left_semi"))
    return pages.join(_sent_if_few(firsts), ["url", "fetched_at"], "left_semi")


def scan_pages(pages: DataFrame) -> DataFrame:
    """Landed documents as the jobs read them: one row per url."""
    return first_fetches(pages.select(*PAGE_COLUMNS))


def refetched_pages(pages: DataFrame) -> DataFrame:
    """Urls landed more than once, with counts, time span and a change flag.

    Content changed when any fetch differs from the earliest one, which is
    the same as the fetches not all being equal, so the smallest and the
    largest digest of the contents are compared.
    """
    first = F.min_by(F.struct("kind", "cik"), F.col("fetched_at"))
    digest = F.sha2("content", 256)
    grouped = (pages.groupBy("url")
               .agg(F.count(F.lit(1)).alias("n_fetches"), first.alias("p"),
                    F.min("fetched_at").alias("first_fetched_at"),
                    F.max("fetched_at").alias("last_fetched_at"),
                    F.min(digest).alias("lo"), F.max(digest).alias("hi")))
    return (grouped.where(F.col("n_fetches") >= 2)
            .select("url", "p.kind", "p.cik", "n_fetches", "first_fetched_at", "last_fetched_at",
                    (F.col("lo") != F.col("hi")).alias("changed")))


def landed_page_inventory(pages: DataFrame) -> DataFrame:
    """Size and freshness of the landed documents per kind."""
    totals = (pages.groupBy("kind")
              .agg(F.count(F.lit(1)).alias("n_fetches"),
                   F.count_distinct("url").alias("n_urls"),
                   F.count_distinct("cik").alias("n_companies"),
                   F.sum(F.length("content")).cast("long").alias("total_chars"),
                   F.max(F.length("content")).cast("long").alias("max_chars"),
                   F.min("fetched_at").alias("first_fetched_at"),
                   F.max("fetched_at").alias("last_fetched_at")))
    refetched = (pages.groupBy("kind", "url").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("kind")
                 .agg(F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("long")
                      .alias("n_refetched")))
    return (totals.join(refetched, "kind", "left")
            .select("kind", "n_fetches", "n_urls", "n_companies",
                    F.coalesce("n_refetched", F.lit(0).cast("long")).alias("n_refetched"),
                    "total_chars", "max_chars", "first_fetched_at", "last_fetched_at"))
