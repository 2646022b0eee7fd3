"""The stored table of each wallet's nearest wallets: refreshed in whole, joined by new wallets in between.

A refresh writes three things: the vectors of all wallets that existed by then, their nearest wallets, and one
row that names both and holds the means and deviations which standardised them. Readers follow that row, which is
written last, so they never mix two refreshes. A new wallet is standardised with the stored figures, searches the
stored vectors, and adds its own rows only. It becomes a neighbour of others with the next refresh.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from walletlens.functions.timecut import as_of_instant
from walletlens.operators import profile as pf
from walletlens.operators import similarity as sim
from walletlens.plans.context import Run
from walletlens.sources.store import TableStore

REFRESHES = "refreshes"


def refresh_index(index: TableStore, raw: DataFrame, k: int, refreshed_at: dt.datetime) -> DataFrame:
    """Rebuild the table from the wallets of ``raw`` created before ``refreshed_at``, or at an unknown time."""
    name = uuid.uuid4().hex
    known = raw.where(F.col("created_at").isNull() | (F.col("created_at") < F.lit(refreshed_at).cast("timestamp")))
    means, deviations = pf.feature_scale(known)
    features = pf.scaled_features(known, means, deviations)
    vectors = index.publish(f"vectors-{name}", sim.vector_groups(features, k)[1])
    nearest = sim.nearest_wallets(features, k, groups=vectors)
    table = index.publish(f"nearest-{name}", nearest.withColumn("joined", F.lit(False)))
    # A lone wallet has no rows, so the table can't tell who was indexed.
    index.publish(f"members-{name}", known.select("address"))
    index.publish(REFRESHES, index.spark.createDataFrame(
        [(name, k, means, deviations)], "name string, k int, means array<double>, deviations array<double>"))
    return table


def latest_refresh(index: TableStore) -> Row | None:
    stored = index.read(REFRESHES)
    return None if stored is None else stored.first()


def join_index(index: TableStore, raw: DataFrame) -> DataFrame:
    """Add the wallets of ``raw`` that the table does not hold yet; return the whole table."""
    last = latest_refresh(index)
    joined = index.read(f"nearest-{last['name']}").where("joined").select(F.col("wallet").alias("address"))
    held = index.read(f"members-{last['name']}").unionByName(joined)
    fresh = raw.join(held, "address", "left_anti")
    features = pf.scaled_features(fresh, last["means"], last["deviations"])
    nearest = sim.nearest_indexed(features, index.read(f"vectors-{last['name']}"), last["k"])
    return index.append(f"nearest-{last['name']}", nearest.withColumn("joined", F.lit(True)))


def wallet_similarity_index(spark: SparkSession, root: str, k: int = 10, as_of=None, refreshed_at=None,
                            into: TableStore | None = None) -> DataFrame:
    """The table after a refresh at ``refreshed_at`` (default: a day before ``as_of``) and the joining of newer wallets.

    With ``into``, a store that already holds a refreshed table, the wallets that it lacks join it and nothing is
    refreshed, unless ``refreshed_at`` asks for it.
    """
    r = Run(spark, root, as_of)
    index = into or TableStore(spark, r.store.scratch("similar"))
    raw = r.keep("raw_features", pf.raw_features(r.profile, r.ranks))
    if refreshed_at is not None or latest_refresh(index) is None:
        moment = as_of_instant(refreshed_at) if refreshed_at is not None else as_of_instant(as_of) - dt.timedelta(days=1)
        refresh_index(index, raw, k, moment)
    return join_index(index, raw)
