"""Exchange prices: newest tick per mapped symbol, and serving status values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlens.functions.timecut import as_of_lit

# Exchange symbols priced in USDT and the coin each one stands for.
SYMBOL_COINS = {
    "BTCUSDT": "btc",
    "LTCUSDT": "ltc",
    "ETHUSDT": "eth",
    "BUSDUSDT": "busd",
    "DAIUSDT": "dai",
    "USDCUSDT": "usdc",
}


def _coin_of(symbol, symbol_map: dict[str, str]):
    pairs = list(chain.from_iterable((F.lit(k), F.lit(v)) for k, v in symbol_map.items()))
    return F.create_map(*pairs)[symbol]


def latest_prices(ticks: DataFrame, symbol_map: dict[str, str] | None = None) -> DataFrame:
    """Newest priced tick per mapped symbol; a tie on time goes to the greatest load_uuid.

    The symbol map is a literal map expression, so there is no join; the newest
    tick is a ``max_by`` aggregate (partial aggregation, no window).
    """
    symbol_map = symbol_map or SYMBOL_COINS
    priced = ticks.where(F.col("symbol_price").isNotNull()).where(
        F.col("symbol_id").isin(list(symbol_map))
    )
    order = F.struct("load_timest", "load_uuid")
    return priced.groupBy("symbol_id").agg(
        F.max_by("symbol_price", order).alias("price_usdt"),
        F.max("load_timest").alias("load_timest"),
    ).select(
        "symbol_id",
        _coin_of(F.col("symbol_id"), symbol_map).alias("coin_id"),
        F.col("price_usdt").cast("decimal(20,8)"),
        "load_timest",
    )


def eth_price(ticks: DataFrame) -> DataFrame:
    """One-row DataFrame ``(price)``: the latest ETHUSDT price (NULL-free ticks)."""
    return (
        latest_prices(ticks, {"ETHUSDT": "eth"})
        .select(F.col("price_usdt").alias("eth_price"))
    )


def prices_at(times: DataFrame, ticks: DataFrame) -> DataFrame:
    """Price of a symbol at given times: ``symbol_id, at, price`` for the distinct ``symbol_id, at`` of ``times``.

    The newest price up to that time counts, or the oldest one if none is that old; symbols without any price have
    no row. Times and ticks are merged day by day, so no task holds all of a symbol; each day starts from the
    last price before it.
    """
    day = F.floor(F.unix_seconds("at") / F.lit(86400)).alias("day")
    priced = ticks.where(F.col("symbol_price").isNotNull()).groupBy("symbol_id", F.col("load_timest").alias("at")).agg(
        F.max_by("symbol_price", "load_uuid").alias("price"))
    rows = priced.select("symbol_id", day, "at", "price", F.lit(False).alias("asked")).unionByName(
        times.select("symbol_id", "at").distinct().select(
            "symbol_id", day, "at", F.lit(None).cast("decimal(20,8)").alias("price"), F.lit(True).alias("asked")))
    days = rows.groupBy("symbol_id", "day").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.col("at"))).alias("closing"))
    earlier = Window.partitionBy("symbol_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = days.select("symbol_id", "day", F.last("closing", ignorenulls=True).over(earlier).alias("opening"))
    oldest = priced.groupBy("symbol_id").agg(F.min_by("price", "at").alias("oldest"))
    so_far = Window.partitionBy("symbol_id", "day").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("newest", F.last("price", ignorenulls=True).over(so_far)).where("asked")
        .join(opened, ["symbol_id", "day"]).join(oldest, "symbol_id")
        .select("symbol_id", "at", F.coalesce("newest", "opening", "oldest").alias("price"))
    )


def status_dictionary(blocks: DataFrame, ticks: DataFrame, as_of=None) -> DataFrame:
    """Two status rows: last Ethereum block time (epoch s) and ETH price in whole dollars.

    Both are global aggregates, so each yields exactly one row even on empty input.
    Casting a decimal to bigint drops the fraction (truncation toward zero).
    """
    last_block = blocks.where(F.col("chain") == "ethereum").agg(
        F.max(F.unix_seconds("timestamp")).cast("bigint").alias("value")
    ).select(F.lit("last_block_timestamp").alias("key"), "value")
    eth = ticks.where((F.col("symbol_id") == "ETHUSDT") & F.col("symbol_price").isNotNull())
    price = eth.agg(
        F.max_by("symbol_price", F.struct("load_timest", "load_uuid")).cast("bigint").alias("value")
    ).select(F.lit("eth_price_usd").alias("key"), "value")
    return last_block.unionByName(price).select(
        "key",
        "value",
        F.lit("INTEGER").alias("value_type"),
        as_of_lit(as_of).alias("updated"),
    )
