"""Streams give the batch result over file and folder tables, and go on where they stopped."""

from __future__ import annotations

from pathlib import Path

from helpers import normalized, spark_rows
from walletlens.operators.events import daily_event_counts, event_sources
from walletlens.plans import maintenance, models
from walletlens.sources import ingest
from walletlens.sources.store import TableStore
from walletlens.streaming import jobs


def test_event_counts_resume_over_a_growing_folder(spark, odd, tmp_path):
    events = spark.read.parquet(f"{odd}/tracker_events.parquet")
    landed, store = str(tmp_path / "tracker_events.parquet"), TableStore(spark, str(tmp_path / "store"))
    early, late = events.randomSplit([0.5, 0.5], seed=1)
    for part in (early, late, early):
        part.repartition(3).write.mode("append").parquet(landed)
        daily, sources = jobs.stream_event_counts(spark, landed, events.schema, store, "counts")
    assert normalized(spark_rows(daily)) == normalized(spark_rows(daily_event_counts(events)))
    assert normalized(spark_rows(sources)) == normalized(spark_rows(event_sources(events)))


def test_folder_and_file_tables_give_the_same_votes_and_prices(spark, small, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for table in Path(small).iterdir():
        if table.stem not in ("votes", "price_ticks"):
            (root / table.name).symlink_to(table)
    for name in ("votes", "price_ticks"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(4).write.parquet(f"{root}/{name}.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    for job in (maintenance.stream_votes, maintenance.stream_latest_prices):
        one_file = normalized(spark_rows(job(spark, small, store)))
        assert one_file and normalized(spark_rows(job(spark, str(root), store))) == one_file
        assert normalized(spark_rows(job(spark, small, store))) == one_file


def test_claims_with_gaps_and_repeats(spark, odd):
    assert models.single_claimed(spark, odd).columns == ["wallet", "token_address"]
    checked = models.validate_claims(spark, odd)
    assert checked.count() == checked.distinct().count()


def test_transfers_resume_from_the_stored_marks(spark, small, tmp_path):
    """Logs that land in block order, some of them twice, give the rows of one load."""
    logs = spark.read.parquet(f"{small}/logs.parquet")
    base = spark.read.parquet(f"{small}/token_transfers.parquet").select(*ingest.TRANSFER_COLUMNS)
    landed, store = str(tmp_path / "logs.parquet"), TableStore(spark, str(tmp_path / "store"))
    new, _late = ingest.split_by_mark(ingest.decode_transfer_logs(logs).select(*base.columns), base, key=ingest.TRANSFER_KEY)
    middle = new.selectExpr("percentile_approx(block_number, 0.5)").first()[0]
    for part in (logs.where(f"block_number <= {middle}"), logs.where(f"block_number > {middle}"), logs):
        part.coalesce(1).write.mode("append").parquet(landed)
        got = jobs.stream_ingest_transfers(spark, landed, logs.schema, base, store, "transfers")
    assert 0 < new.where(f"block_number <= {middle}").count() < new.count()
    assert normalized(spark_rows(got)) == normalized(spark_rows(new))
