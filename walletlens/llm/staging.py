"""Intermediate tables on the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from walletlens.sources.store import TableStore


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the written copy.

    Later steps read the copy, so a lost executor costs a read and not the work behind it.
    """
    path = TableStore(df.sparkSession).scratch(label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
