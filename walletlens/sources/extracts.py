"""Readers of landed extract files: gzip CSV and gzip JSON lines, and bulk object loads.

Extracts are laid out under ``<root>/<chain>/<entity>/``, one file (or one folder
of part files) per block range, e.g. ``<entity>-<start>-<end>.csv.gz``. Every
``*.csv.gz`` / ``*.json.gz`` file below the entity folder is read. CSV columns
bind by header name (all read as text, then cast to the declared type by name),
so a reordered or widened header still loads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv_extracts(spark: SparkSession, root: str, entity: str, schema: StructType,
                      chain: str = "*", start: int | None = None, end: int | None = None) -> DataFrame:
    """Typed rows of one entity's CSV extracts; optional range of block numbers, both ends included.

    Empty strings become NULL. Array columns are written as JSON text and parsed back.
    """
    df = (
        spark.read.option("header", True).option("mode", "FAILFAST").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv.gz").csv(f"{root}/{chain}/{entity}")
    )
    df = df.select([F.when(F.col(f"`{c}`") == "", None).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])
    for field in schema.fields:
        if field.name in df.columns and field.dataType.typeName() in ("array", "struct", "map"):
            df = df.withColumn(field.name, F.from_json(field.name, field.dataType))
    typed = _cast_by_name(df, schema)
    block = "block_number" if "block_number" in schema.fieldNames() else "number"
    if start is not None:
        typed = typed.where(F.col(block) >= start)
    if end is not None:
        typed = typed.where(F.col(block) <= end)
    return typed


def read_json_extracts(spark: SparkSession, root: str, entity: str, schema: StructType,
                       day: str | None = None, chain: str = "*") -> DataFrame:
    """Gzip JSON lines of one entity (optionally one day's folder) with a declared schema."""
    folder = f"{root}/{chain}/{entity}" + (f"/{day}" if day else "")
    return (
        spark.read.schema(schema).option("mode", "FAILFAST").option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json.gz").json(folder)
    )


def load_objects(spark: SparkSession, prefix: str, suffix: str, fmt: str,
                 schema: StructType | None = None) -> DataFrame:
    """Every object under ``prefix`` whose name ends with ``suffix``, in format ``fmt``."""
    reader = spark.read.format(fmt).option("recursiveFileLookup", True).option("pathGlobFilter", f"*{suffix}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(prefix)


def load_parquet(spark: SparkSession, path: str, rename: dict[str, str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.withColumnsRenamed(rename) if rename else df


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1) -> DataFrame:
    """Snapshot a relational query; an empty result is an error."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) source")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower).option(
            "upperBound", upper).option("numPartitions", partitions)
    df = reader.load()
    if df.isEmpty():
        raise ValueError("the source query returned no rows")
    return df
