"""Cross-chain wallet profiles, the rank formula, paging and lookup.

The profile is built with one ``groupBy(address)`` over a union of the
per-chain attribute tables (each brings only its own columns), then left joins
of the address-keyed identity tables. All of them are hash-partitioned by
address, so the joins reuse the aggregate's partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.addresses import hex_key
from walletlens.functions.timecut import as_of_lit, whole_days_between

RAW = "decimal(38,0)"


def tracked_wallets(owners: DataFrame, last_events: DataFrame, audiences: DataFrame) -> DataFrame:
    """Distinct addresses that own an NFT, were seen by a tracker, or are in an audience."""
    return (
        owners.select(F.col("wallet").alias("address"))
        .unionByName(last_events.select("address"))
        .unionByName(audiences.select("address"))
        .distinct()
    )


def _empty_to_null(c):
    return F.when(F.size(c) > 0, c)


def wallet_profile(
    wallets: DataFrame,
    first_seen: DataFrame,
    caps: DataFrame,
    nft_counts: DataFrame,
    tx_counts: DataFrame,
    recent_tx: DataFrame,
    volumes: DataFrame,
    labels: DataFrame,
    whitelist: DataFrame,
    ens: DataFrame,
    emails: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """One row per tracked wallet combining all attributes across chains."""
    parts = [
        first_seen.select("address", "created_at"),
        caps.select("address", "wallet_usd_cap"),
        nft_counts.select("address", "nfts_count"),
        tx_counts.select("address", "tx_count"),
        recent_tx.select("address", "last_month_tx_count"),
        volumes.select("address", "last_month_in_volume", "last_month_out_volume"),
        labels.select("address", "labels"),
        whitelist.select("address", "whitelist_activity"),
    ]
    longf = parts[0]
    for p in parts[1:]:
        longf = longf.unionByName(p, allowMissingColumns=True)
    longf = longf.join(wallets, "address", "left_semi")
    agg = longf.groupBy("address").agg(
        F.min("created_at").alias("created_at"),
        F.sum("wallet_usd_cap").alias("wallet_usd_cap"),
        F.sum("nfts_count").cast("bigint").alias("nfts_count"),
        F.sum("tx_count").cast("bigint").alias("tx_count"),
        F.sum("last_month_tx_count").cast("bigint").alias("last_month_tx_count"),
        F.sum("last_month_in_volume").cast(RAW).alias("last_month_in_volume"),
        F.sum("last_month_out_volume").cast(RAW).alias("last_month_out_volume"),
        _empty_to_null(F.sort_array(F.array_distinct(F.flatten(F.collect_list("labels"))))).alias("labels"),
        _empty_to_null(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("whitelist_activity"))))
        ).alias("whitelist_activity"),
    )
    inn, out = F.col("last_month_in_volume"), F.col("last_month_out_volume")
    volume = F.when(inn.isNull() & out.isNull(), F.lit(None).cast(RAW)).otherwise(
        (F.coalesce(inn, F.lit(0).cast(RAW)) + F.coalesce(out, F.lit(0).cast(RAW))).cast(RAW)
    )
    social = profiles.select("address", "twitter_username", "twitter_followers_count", "twitter_avatar_url")
    prof = (
        wallets.join(agg, "address", "left")
        .join(ens.select("address", "ens_name"), "address", "left")
        .join(emails.select("address", "email"), "address", "left")
        .join(social, "address", "left")
    )
    return prof.select(
        "address",
        hex_key(F.col("address")).alias("wallet_b"),
        "created_at",
        F.coalesce(F.col("wallet_usd_cap"), F.lit(0)).cast("bigint").alias("wallet_usd_cap"),
        "nfts_count",
        "tx_count",
        "last_month_tx_count",
        "last_month_in_volume",
        "last_month_out_volume",
        volume.alias("last_month_volume"),
        "labels",
        "whitelist_activity",
        "ens_name",
        "email",
        "twitter_username",
        "twitter_followers_count",
        "twitter_avatar_url",
    )


def _term(x, base: float, cap: float, weight: float):
    """``weight * min(ln(1 + x) / ln(base), cap)``, 0 when x is NULL or ln is undefined."""
    val = F.least(F.log(1 + x.cast("double")) / F.lit(math.log(base)), F.lit(cap))
    return F.when(x.isNull() | (1 + x.cast("double") <= 0), F.lit(0.0)).otherwise(F.lit(weight) * val)


def rank_points(profile: DataFrame, as_of=None):
    age = whole_days_between(F.col("created_at"), as_of_lit(as_of))
    followers = F.col("twitter_followers_count")
    return (
        _term(F.col("nfts_count"), 3, 4.4, 5.682)
        + _term(F.col("wallet_usd_cap"), 2, 14, 1.72)
        + _term(age, 2, 10, 2.1)
        + _term(F.col("last_month_tx_count"), 1.13, 25, 0.4)
        + F.when(followers.isNull(), F.lit(0.0)).otherwise(
            F.lit(6.25) * F.least(F.log(1 + F.greatest(followers, F.lit(200)).cast("double"))
                                  / F.lit(math.log(201)), F.lit(1.6))
        )
        + F.when(F.col("ens_name").isNotNull(), F.lit(10.0)).otherwise(F.lit(0.0))
    )


def wallet_rank(profile: DataFrame, as_of=None) -> DataFrame:
    """Integer rank 0..100: capped points, divided by 10 for bots or 1/0.6 for hunters."""
    labels = F.coalesce(F.col("labels"), F.array().cast("array<string>"))
    divisor = F.when(F.array_contains(labels, "nonhuman"), F.lit(10.0)).when(
        F.array_contains(labels, "hunter"), F.lit(1 / 0.6)
    ).otherwise(F.lit(1.0))
    rank = F.floor(F.least(rank_points(profile, as_of), F.lit(100.0)) / divisor).cast("int")
    return profile.select("address", rank.alias("wallet_rank"))


SORTABLE = ["created_at", "nfts_count", "twitter_followers_count", "wallet_usd_cap", "wallet_rank", "tx_count"]


GATHERED_ROWS = 100_000


def segment_page(profile: DataFrame, ranks: DataFrame, sort: str, descending: bool, limit: int,
                 offset: int = 0, label: str | None = None, gathered: int = GATHERED_ROWS) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the profile ordered by ``sort`` (NULLs last), then address.

    Pages that end within the first ``gathered`` rows are a plain top-k. Deeper ones sort all rows by range
    instead: the sizes of the ranges tell which of them the page touches, and only these are numbered.
    """
    if sort not in SORTABLE:
        raise ValueError(f"sort must be one of {SORTABLE}")
    rows = profile.join(ranks, "address")
    if label is not None:
        rows = rows.where(F.array_contains(F.coalesce("labels", F.array().cast("array<string>")), label))
    rows = rows.select("address", F.col(sort).cast("string").alias("sort_value"), "wallet_rank", F.col(sort).alias("_k"))
    order = [F.col("_k").desc_nulls_last() if descending else F.col("_k").asc_nulls_last(), F.col("address").asc()]
    if offset + limit <= gathered:
        page = rows.orderBy(*order).offset(offset).limit(limit)
        numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
    else:
        ranged = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
        sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
        end = F.sum("_n").over(Window.orderBy("_part"))
        touched = sizes.withColumn("_start", end - F.col("_n")).where(
            (F.col("_start") < offset + limit) & (F.col("_start") + F.col("_n") > offset)).select("_part", "_start")
        place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
        numbered = ranged.join(F.broadcast(touched), "_part").withColumn("position", F.col("_start") + place).where(
            F.col("position").between(offset + 1, offset + limit))
    return numbered.select(F.col("position").cast("bigint"), "address", "sort_value", "wallet_rank")


def wallet_lookup(profile: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (term, address) where the lower-cased term equals the address or ENS name."""
    keys = profile.select(
        "address", F.explode(F.array_distinct(F.array(F.lower("address"), F.lower("ens_name")))).alias("_k")
    ).where(F.col("_k").isNotNull())
    t = terms.select("term", F.lower("term").alias("_k"))
    return t.join(keys, "_k").select("term", "address").distinct()


def ranked_batch(ranks: DataFrame, page: int = 0, size: int = 1_000_000) -> DataFrame:
    """One page of wallets by descending rank, then address, with 0-based positions.

    No global window: rows are bucketed by (rank, address prefix); bucket sizes are
    counted (at most 101 x 4096 rows) and turned into start offsets, and only the
    buckets overlapping the requested page are numbered, each in its own task.
    """
    bucketed = ranks.select("address", "wallet_rank", F.substring("address", 1, 5).alias("_b"))
    sizes = bucketed.groupBy("wallet_rank", "_b").agg(F.count("*").alias("_n"))
    order = Window.orderBy(F.desc("wallet_rank"), F.asc("_b")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts = sizes.withColumn("_end", F.sum("_n").over(order)).withColumn("_start", F.col("_end") - F.col("_n"))
    total = starts.agg(F.sum("_n").alias("n")).first()["n"] or 0
    if total == 0:
        return ranks.sparkSession.createDataFrame([], "position bigint, address string")
    pages = -(-total // size)
    p = page % pages
    lo, hi = p * size, (p + 1) * size
    touched = starts.where((F.col("_start") < hi) & (F.col("_end") > lo)).select("wallet_rank", "_b", "_start")
    w = Window.partitionBy("wallet_rank", "_b").orderBy("address")
    numbered = bucketed.join(F.broadcast(touched), ["wallet_rank", "_b"]).withColumn(
        "position", (F.col("_start") + F.row_number().over(w) - 1).cast("bigint")
    )
    return numbered.where((F.col("position") >= lo) & (F.col("position") < hi)).select("position", "address")


def name_lookup_candidates(nft_counts: DataFrame) -> DataFrame:
    return nft_counts.where(F.col("nfts_count") > 0).select("address").distinct()


FEATURE_WEIGHTS = [0.0, 0.1, 0.3, 0.3, 100.0]


def raw_features(profile: DataFrame, ranks: DataFrame) -> DataFrame:
    """``address, created_at, raw``, where raw is ``[0, 0, ln(1+nfts), ln(1+cap), rank]``."""
    rows = profile.select("address", "created_at", "nfts_count", "wallet_usd_cap").join(ranks, "address")
    return rows.select("address", "created_at", F.array(
        F.lit(0.0),
        F.lit(0.0),
        F.log1p(F.coalesce(F.col("nfts_count"), F.lit(0)).cast("double")),
        F.log1p(F.coalesce(F.col("wallet_usd_cap"), F.lit(0)).cast("double")),
        F.coalesce(F.col("wallet_rank"), F.lit(0)).cast("double"),
    ).alias("raw"))


def feature_scale(raw: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each raw feature: one global aggregate of ten numbers."""
    size = len(FEATURE_WEIGHTS)
    stats = raw.agg(*[F.avg(F.col("raw")[i]) for i in range(size)],
                    *[F.stddev_pop(F.col("raw")[i]) for i in range(size)]).first()
    values = [x or 0.0 for x in stats]
    return values[:size], values[size:]


def scaled_features(raw: DataFrame, means: list[float], deviations: list[float],
                    weights=FEATURE_WEIGHTS) -> DataFrame:
    """``address, features``: raw features standardised, then weighted; a zero deviation gives 0."""
    feats = []
    for i, (mean, deviation) in enumerate(zip(means, deviations)):
        z = (F.col("raw")[i] - F.lit(mean)) / F.lit(deviation) if deviation > 0 else F.lit(0.0)
        feats.append((z * F.lit(float(weights[i]))).cast("double"))
    return raw.select("address", F.array(*feats).alias("features"))


def wallet_features(profile: DataFrame, ranks: DataFrame, weights=FEATURE_WEIGHTS) -> DataFrame:
    """Feature vector of every wallet, standardised over all of them."""
    raw = raw_features(profile, ranks)
    return scaled_features(raw, *feature_scale(raw), weights)
