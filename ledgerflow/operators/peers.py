"""Companies whose statements are built alike.

A company's profile is each line's share of its revenue or total assets at its
newest fiscal year end, so size does not matter. Profiles are compared in
blocks: two blocks meet in one group, which keeps for each company its nearest
ones of the other block. The work is quadratic in companies, not in rows, and
a task holds two blocks at a time, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import BALANCE, INCOME
from ledgerflow.operators.facts import canonical_metric
from ledgerflow.operators.normalize import dealt

#: Companies in a block, and how many of them are compared at a time.
BLOCK, AT_ONCE = 2000, 500


def statement_profiles(shares: DataFrame, n_rows: int) -> DataFrame:
    """(cik, date, lines, shares): the shares of a company's lines at its newest full fiscal year.

    Lines are given as hashes of statement and metric. Companies without
    twelve months of revenue have no profile. ``n_rows`` is about how many
    shares there are.
    """
    is_balance = F.col("statement") == BALANCE
    rows = dealt(shares.where(F.col("share").isNotNull()), n_rows, "cik")
    is_year = (F.col("statement") == INCOME) & (F.col("metric") == "revenue") & (F.col("duration_months") == 12)
    newest = F.max(F.when(is_year, F.col("date"))).over(Window.partitionBy("cik"))
    name = F.when(is_balance, canonical_metric(F.col("metric"))).otherwise(F.col("metric"))
    return (rows.withColumn("newest", newest)
            .where((F.col("date") == F.col("newest"))
                   & F.when(is_balance, F.col("duration_months").isNull()).otherwise(F.col("duration_months") == 12))
            .groupBy("cik", "date", F.xxhash64("statement", name).alias("line"))
            .agg(F.min_by("share", "metric").alias("share"))
            .groupBy("cik", "date").agg(F.sort_array(F.collect_list(F.struct("line", "share"))).alias("lines"))
            .select("cik", "date", F.col("lines.line").alias("lines"), F.col("lines.share").alias("shares")))


def _nearest(asked: pa.Table, offered: pa.Table, k: int) -> list[np.ndarray]:
    """(cik, peer_cik, distance) of the ``k`` offered companies nearest to each company asked for."""
    sides = [asked, offered]
    ciks, peer_ciks = (s["cik"].to_numpy() for s in sides)
    owners = np.repeat(np.arange(len(ciks) + len(peer_ciks)),
                       np.concatenate([s["lines"].combine_chunks().value_lengths().to_numpy() for s in sides]))
    lines, values = (np.concatenate([s[c].combine_chunks().flatten().to_numpy() for s in sides]) for c in ("lines", "shares"))
    _, column, holders = np.unique(lines, return_inverse=True, return_counts=True)
    # a line of one company adds its square to each distance; only the others need a column
    shared = holders[column] > 1
    alone = np.bincount(owners[~shared], values[~shared] ** 2, len(ciks) + len(peer_ciks))
    columns = np.cumsum(holders > 1) - 1
    table = np.zeros((len(alone), int((holders > 1).sum())))
    table[owners[shared], columns[column[shared]]] = values[shared]
    peers, peers_alone, found = table[len(ciks):], alone[len(ciks):], []
    for i, cik in enumerate(ciks):
        distance = np.sqrt(((peers - table[i]) ** 2).sum(1) + peers_alone + alone[i])
        best = np.lexsort((peer_ciks, distance))
        best = best[peer_ciks[best] != cik][:k]
        found.append((np.full(len(best), cik), peer_ciks[best], distance[best]))
    return [np.concatenate(c) for c in zip(*found)]


def comparable_companies(shares: DataFrame, k: int = 10, n_rows: int | None = None) -> DataFrame:
    """The ``k`` companies with the nearest profiles for each company, by Euclidean distance.

    ``shares`` are common-size statements. A line that only one of two
    companies has counts as 0 for the other. Of equally distant companies the
    one with the lower cik comes first. ``n_rows`` is about how many shares
    there are; they are counted without it.
    """

    def compare(group: pa.Table) -> pa.Table:
        low, high = (group.filter(pc.equal(group["block"], group[side][0])) for side in ("low", "high"))
        ways = [(low, high)] if group["low"][0] == group["high"][0] else [(low, high), (high, low)]
        found = [_nearest(asked.slice(i, AT_ONCE), offered.slice(j, AT_ONCE), k) for asked, offered in ways
                 for i in range(0, len(asked), AT_ONCE) for j in range(0, len(offered), AT_ONCE)]
        cik, peer, distance = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((peer, distance, cik))
        # of what the parts of the other block gave a company, the nearest ones are kept
        best = order[np.arange(len(order)) - np.searchsorted(cik[order], cik[order]) < k]
        return pa.table([cik[best], peer[best], distance[best]], ["cik", "peer_cik", "distance"])

    n_rows = shares.count() if n_rows is None else n_rows
    profiles = statement_profiles(shares, n_rows).checkpoint(eager=True)
    n_profiles = profiles.count()
    n_blocks = max(1, -(-n_profiles // BLOCK))
    # every two blocks meet once, and each block meets itself
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))
    met = (profiles.select("cik", "lines", "shares", F.pmod(F.xxhash64("cik"), F.lit(n_blocks)).alias("block"))
           .select("*", other.alias("other"))
           .select("cik", "lines", "shares", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    found = (dealt(met, n_profiles * n_blocks, "low", "high").groupBy("low", "high")
             .applyInArrow(compare, "cik long, peer_cik long, distance double"))
    order = Window.partitionBy("cik").orderBy("distance", "peer_cik")
    dates = profiles.select("cik", "date")
    return (dealt(found, n_profiles * n_blocks * k, "cik")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(dates, "cik")
            .join(dates.select(F.col("cik").alias("peer_cik"), F.col("date").alias("peer_date")), "peer_cik")
            .select("cik", "peer_cik", "rank", "date", "peer_date", "distance"))
