"""A small versioned table store on the cluster's shared checkpoint folder.

Jobs publish intermediate and serving tables here so later jobs can reuse them
without recomputing, and so lineage is cut. The folder is the session's
``spark.checkpoint.dir``, so on a cluster it is shared storage.

A table is a folder of immutable versions ``<name>/v-<id>/`` plus numbered pointer
files ``<name>/_CURRENT-<number>``, of which the last names the live version.
Publishing writes a new version completely, then a new pointer under a name of its
own, so readers see either the old or the new table, never a partial one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/") + "/walletlens"


class TableStore:
    """Versioned Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or storage_root(spark)).rstrip("/")

    # Hadoop file-system helpers ------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str | None:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    # Tables --------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _pointers(self, name: str) -> list[int]:
        fs, p = self._fs_path(self.table_path(name))
        names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(n.partition("-")[2]) for n in names if n.startswith("_CURRENT-"))

    def _point_to(self, name: str, version: str) -> None:
        """Make ``version`` live. The pointer gets its name only once it is written, and no pointer is replaced."""
        draft = f"{self.table_path(name)}/_draft-{uuid.uuid4().hex}"
        self._write_text(draft, version)
        fs, source = self._fs_path(draft)
        number = (self._pointers(name) or [0])[-1] + 1
        while not fs.rename(source, self._fs_path(f"{self.table_path(name)}/_CURRENT-{number}")[1]):
            if number not in self._pointers(name):
                raise OSError(f"cannot write the pointer of {name}")
            number += 1

    def current_path(self, name: str) -> str | None:
        pointers = self._pointers(name)
        version = self._read_text(f"{self.table_path(name)}/_CURRENT-{pointers[-1]}") if pointers else None
        return f"{self.table_path(name)}/{version.strip()}" if version else None

    def _folders(self, name: str) -> list[str]:
        """The folders that make up the live table, as its last pointer lists them."""
        pointers = self._pointers(name)
        return (self._read_text(f"{self.table_path(name)}/_CURRENT-{pointers[-1]}") or "").split() if pointers else []

    def read(self, name: str) -> DataFrame | None:
        folders = self._folders(name)
        return self.spark.read.parquet(*[f"{self.table_path(name)}/{f}" for f in folders]) if folders else None

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` as files of their own, all at once for readers; return the whole table.

        Rows already stored are not read. One job at a time may write to a table.
        """
        version = f"v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.table_path(name)}/{version}")
        self._point_to(name, "\n".join([*self._folders(name), version]))
        return self.read(name)

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                options: dict | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name``, switch to it, and return it read back."""
        version = f"v-{uuid.uuid4().hex}"
        path = f"{self.table_path(name)}/{version}"
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._point_to(name, version)
        # A partitioned table without rows has no file to tell the schema.
        reader = self.spark.read.schema(df.schema) if partition_by else self.spark.read
        return reader.parquet(path)

    def replace_slice(self, name: str, fresh: DataFrame, keep) -> DataFrame:
        """Replace the rows of ``name`` outside ``keep`` with ``fresh``.

        ``keep`` is a Column predicate on existing rows: rows where it holds stay,
        the rest (the slice) is deleted and ``fresh`` inserted. An empty ``fresh``
        still clears the slice. The new version is written whole before the
        pointer switches, so it never reads and overwrites the same folder.
        """
        old = self.read(name)
        new = fresh if old is None else old.where(keep).unionByName(fresh)
        return self.publish(name, new)

    def replace_parts(self, name: str, fresh: DataFrame, replaced: DataFrame) -> DataFrame:
        """Replace the parts of ``name`` whose key is in ``replaced`` with the rows of ``fresh``; return the whole table.

        The columns of ``replaced``, one row per part, are the key. Each part is a folder of its own. The pointer
        lists the folders that make up the table, so other parts are neither read nor written, and readers see
        all parts change at once.
        """
        part = F.hex(F.xxhash64(*replaced.columns))
        version = f"v-{uuid.uuid4().hex}"
        fresh.withColumn("part", part).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(
            f"{self.table_path(name)}/{version}")
        gone = {r[0] for r in replaced.select(part).collect()}
        held = [r[0] for r in fresh.select(*replaced.columns).distinct().select(part).collect()]
        kept = [folder for folder in self._folders(name) if folder.rpartition("=")[2] not in gone]
        folders = kept + [f"{version}/part={key}" for key in sorted(held)]
        self._point_to(name, "\n".join(folders))
        if not folders:
            return self.spark.createDataFrame([], fresh.schema)
        return self.spark.read.schema(fresh.schema).parquet(*[f"{self.table_path(name)}/{folder}" for folder in folders])

    def scratch(self, label: str) -> str:
        """A fresh folder path for one run of a job (checkpoints, exports)."""
        return f"{self.root}/runs/{label}-{uuid.uuid4().hex}"
