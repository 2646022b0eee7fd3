"""The table of user records, loaded anew every day from the extracts of several applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.sources.extracts import load_parquet
from walletlens.sources.store import TableStore

USER_COLUMNS = ["id", "email", "address"]


def reload_users(store: TableStore, extracts: dict[str, dict[str, str]], name: str = "users") -> DataFrame:
    """Replace the user table with the rows of all ``extracts`` and return it.

    ``extracts`` maps the path of each application's Parquet extract to the new names of its columns. The first
    extract replaces the staged table, the others are appended, and repeated rows are dropped. Readers see the
    old table until the new one is complete. Addresses are lower-cased; users in no extract are gone.
    """
    staged = store.scratch("users")
    for k, (path, names) in enumerate(extracts.items()):
        rows = load_parquet(store.spark, path, names).select("id", "email", F.lower("address").alias("address"))
        rows.write.mode("append" if k else "errorifexists").parquet(staged)
    return store.publish(name, store.spark.read.parquet(staged).select(*USER_COLUMNS).distinct())
