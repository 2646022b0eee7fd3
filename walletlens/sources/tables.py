"""Raw input tables of the wallet models, read from one folder of Parquet files.

Each raw table is ``<root>/<name>.parquet``, or what :mod:`walletlens.sources.loaded` makes of it where ``root``
holds loaded tables. Copies of one record (same key) are
identical rows, so de-duplication on the key is exact; the ``distinct_*``
accessors do it once per ``WalletTables`` and hand the same DataFrame to every
operator of a job, so Spark can reuse the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.sources.loaded import LoadedTables

RAW_TABLES = (
    "blocks",
    "chain_txs",
    "traces",
    "logs",
    "token_transfers",
    "multi_token_transfers",
    "contracts",
    "price_ticks",
    "tracker_events",
    "votes",
    "wallet_meta",
    "address_lists",
    "claim_requests",
)

TRANSFER_KEY = ["chain", "transaction_hash", "log_index"]


class WalletTables:
    """Lazy accessors for the raw tables under ``root`` and their de-duplicated forms."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loaded = LoadedTables.open(spark, self.root)
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        return self._memo(name, lambda: self.loaded.read(name) if self.loaded else self.spark.read.parquet(
            f"{self.root}/{name}.parquet"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.raw(name)
        raise AttributeError(name)

    # De-duplicated facts -------------------------------------------------
    def distinct_blocks(self) -> DataFrame:
        """One row per (chain, number), only the columns the models read."""
        return self._memo(
            "d_blocks",
            lambda: self.raw("blocks")
            .select("chain", "number", "timestamp", "miner")
            .dropDuplicates(["chain", "number"]),
        )

    def distinct_transactions(self) -> DataFrame:
        return self._memo(
            "d_txs", lambda: self.raw("chain_txs").dropDuplicates(["chain", "hash"])
        )

    def distinct_traces(self) -> DataFrame:
        return self._memo(
            "d_traces", lambda: self.raw("traces").dropDuplicates(["chain", "trace_id"])
        )

    def distinct_transfers(self) -> DataFrame:
        return self._memo(
            "d_transfers", lambda: self.raw("token_transfers").dropDuplicates(TRANSFER_KEY)
        )

    def distinct_multi_transfers(self) -> DataFrame:
        """One row per transfer; a loaded batch event moves several tokens, told apart by their ``item``."""
        def build() -> DataFrame:
            rows = self.raw("multi_token_transfers")
            return rows.dropDuplicates(TRANSFER_KEY + ["item"] * ("item" in rows.columns))
        return self._memo("d_multi", build)

    # Lists ---------------------------------------------------------------
    def address_list(self, kind: str) -> DataFrame:
        """Rows of ``address_lists`` of one ``list_kind``."""
        return self._memo(
            f"list_{kind}", lambda: self.raw("address_lists").where(F.col("list_kind") == kind)
        )

    def chain_addresses(self, kind: str) -> DataFrame:
        """Distinct ``(chain, address)`` of one list kind (exact addresses)."""
        return self._memo(
            f"set_{kind}",
            lambda: self.address_list(kind)
            .where(F.col("address").isNotNull())
            .select("chain", "address")
            .distinct(),
        )

    def contract_addresses(self) -> DataFrame:
        """Distinct ``(chain, address)`` with any contracts row."""
        return self._memo(
            "contract_set", lambda: self.raw("contracts").select("chain", "address").distinct()
        )
