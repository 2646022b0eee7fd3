"""Structured Streaming versions of the continuous jobs.

Each stream reads landed files with a declared schema, keeps a checkpoint in the
table store (shared storage), and publishes with ``foreachBatch``. Writes are
keyed by the micro-batch id, so a replayed batch overwrites its own output
instead of appending twice. ``trigger(availableNow=True)`` processes everything
landed and stops, which is how the jobs run on a schedule; without it they run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.operators.events import daily_event_counts, event_sources
from walletlens.operators.prices import SYMBOL_COINS, _coin_of
from walletlens.sources.ingest import TRANSFER_KEY, decode_transfer_logs, split_by_mark
from walletlens.sources.store import TableStore

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, available_now: bool = True, timeout: float | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination(timeout) if timeout else q.awaitTermination()
    return q


def landed_files(spark: SparkSession, schema, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a Parquet table's files, whether ``path`` is one file or a folder that more files land in.

    Spark takes a plain path for a folder, so the path is given as a pattern that only it matches.
    """
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


def stream_ingest_transfers(
    spark: SparkSession,
    logs_path: str,
    logs_schema,
    base_transfers: DataFrame,
    store: TableStore,
    name: str,
    available_now: bool = True,
) -> DataFrame:
    """Decode landed log files into transfers and append those above the running mark.

    The target is ``base_transfers`` plus everything this stream appended (under
    ``<name>/appended``). Each micro-batch is checked (no NULL keys, ``0x``
    prefixes) before its rows are written to ``batch=<id>``; a replayed batch id
    rewrites the same folder, so no row is appended twice. The greatest block of
    each chain is kept per batch, so only a stream's first batch reads the target.
    """
    root = store.table_path(name)
    appended_root = f"{root}/appended"
    checkpoint = f"{root}/_checkpoint"
    stream = landed_files(spark, logs_schema, logs_path)
    decoded = decode_transfer_logs(stream)
    cols = list(base_transfers.columns)

    def loaded_blocks(batch_id: int) -> DataFrame:
        """``chain, block_number`` with the greatest block of each chain before this batch."""
        last = _batch_folder(f"{root}/marks", batch_id - 1)
        if store.exists(f"{last}/_SUCCESS"):
            return spark.read.parquet(last)
        target = base_transfers.select("chain", "block_number")
        if store.exists(appended_root):
            target = target.unionByName(spark.read.parquet(appended_root).where(F.col("batch") < batch_id).select(
                "chain", "block_number"))
        return target

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        before = loaded_blocks(batch_id).groupBy("chain").agg(F.max("block_number").alias("block_number")).checkpoint()
        new, _late = split_by_mark(batch.select(*cols), before, key=TRANSFER_KEY)
        bad = new.where(
            F.col("transaction_hash").isNull() | F.col("log_index").isNull()
            | ~F.col("from_address").startswith("0x") | ~F.col("to_address").startswith("0x")
        )
        if not bad.isEmpty():
            raise ValueError(f"micro-batch {batch_id} failed its checks")
        new.write.mode("overwrite").parquet(_batch_folder(appended_root, batch_id))
        added = spark.read.schema(new.schema).parquet(_batch_folder(appended_root, batch_id)).select("chain", "block_number")
        before.unionByName(added).groupBy("chain").agg(F.max("block_number").alias("block_number")).write.mode(
            "overwrite").parquet(_batch_folder(f"{root}/marks", batch_id))

    _run(decoded.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint), available_now)
    if not store.exists(appended_root):
        return spark.createDataFrame([], base_transfers.schema)
    return spark.read.parquet(appended_root).select(*cols)


def _publish_state(store: TableStore, name: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(name, batch)
    return publish


def stream_event_counts(spark: SparkSession, events_path: str, schema, store: TableStore, name: str,
                        available_now: bool = True) -> tuple[DataFrame, DataFrame]:
    """Daily event counts and source counts kept current from one event stream.

    Each micro-batch adds the few columns that counting needs to ``<name>/events`` and publishes both
    tables anew from there. Retried events share an id and count once however late a copy lands, without
    any streaming state that grows with the ids seen.
    """
    seen = f"{store.table_path(name)}/events"
    columns = ["id", "tracker_id", "type", "timestamp", "page_utm_source"]

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(_batch_folder(seen, batch_id))
        events = spark.read.parquet(seen)
        store.publish(f"{name}/daily", daily_event_counts(events))
        store.publish(f"{name}/sources", event_sources(events))

    events = landed_files(spark, schema, events_path).select(*columns)
    _run(events.writeStream.foreachBatch(count).option(
        "checkpointLocation", f"{store.table_path(name)}/_checkpoint"), available_now)
    none = spark.createDataFrame([], schema)
    daily, sources = store.read(f"{name}/daily"), store.read(f"{name}/sources")
    return (daily_event_counts(none) if daily is None else daily, event_sources(none) if sources is None else sources)


def stream_latest_prices(spark: SparkSession, ticks_path: str, schema, store: TableStore, name: str,
                         symbol_map: dict[str, str] | None = None, available_now: bool = True) -> DataFrame:
    """Newest price per mapped symbol as polls arrive; an older late poll never wins."""
    symbol_map = symbol_map or SYMBOL_COINS
    ticks = landed_files(spark, schema, ticks_path).where(
        F.col("symbol_price").isNotNull() & F.col("symbol_id").isin(list(symbol_map))
    )
    state = ticks.groupBy("symbol_id").agg(
        F.max_by("symbol_price", F.struct("load_timest", "load_uuid")).alias("price_usdt"),
        F.max("load_timest").alias("load_timest"),
    ).select(
        "symbol_id", _coin_of(F.col("symbol_id"), symbol_map).alias("coin_id"),
        F.col("price_usdt").cast("decimal(20,8)"), "load_timest",
    )
    w = state.writeStream.outputMode("complete").foreachBatch(_publish_state(store, name)).option(
        "checkpointLocation", f"{store.table_path(name)}/_checkpoint"
    )
    _run(w, available_now)
    return store.read(name)


def stream_votes(spark: SparkSession, votes_path: str, schema, store: TableStore, name: str,
                 available_now: bool = True) -> DataFrame:
    """Append each vote id once, however often overlapping pages repeat it.

    ``dropDuplicates(["id"])`` keeps the seen ids in checkpointed state, so a copy
    arriving in any later batch, or after a restart, is not appended again. The ids
    stay for good, so the state lives on the executors' disks instead of in memory.
    """
    votes = landed_files(spark, schema, votes_path).dropDuplicates(["id"]).select(
        "id", "voter", F.timestamp_seconds("created").alias("created"), "choice",
        F.col("space.id").alias("space"),
    )
    root = store.table_path(name)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(f"{root}/appended", batch_id))

    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, DISK_STATE)
    try:
        _run(votes.writeStream.foreachBatch(append).option("checkpointLocation", f"{root}/_checkpoint"), available_now)
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    if not store.exists(f"{root}/appended"):
        return spark.createDataFrame([], "id string, voter string, created timestamp, choice string, space string")
    return spark.read.parquet(f"{root}/appended").drop("batch")
