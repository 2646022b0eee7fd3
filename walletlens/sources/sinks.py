"""Writers: Parquet and compressed JSON exports, clustered copies, messages, serving loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


#: Keeps the microseconds of timestamps, which Spark's JSON files otherwise cut.
JSON_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet; an empty result is an error. Returns the files read back."""
    if df.isEmpty():
        raise ValueError("refusing to export an empty result")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_increment(df: DataFrame, path: str, column: str = "block_number", after=None) -> tuple[DataFrame, object]:
    """Rows with ``column > after`` (all rows when None) as gzip JSON lines; returns (rows read back, new mark)."""
    rows = df if after is None else df.where(F.col(column) > after)
    rows.write.mode("errorifexists").option("compression", "gzip").option("timestampFormat", JSON_TIMES).json(path)
    back = df.sparkSession.read.schema(df.schema).option("timestampFormat", JSON_TIMES).json(path)
    mark = back.agg(F.max(column)).first()[0]
    return back, (mark if mark is not None else after)


def write_clustered(df: DataFrame, path: str, sort_keys: list[str], partition_by: list[str],
                    unique: list[str] | None = None) -> DataFrame:
    """One copy of ``df`` partitioned by ``partition_by`` and sorted by ``sort_keys`` within files.

    Of rows that repeat the key ``unique``, which must be alike, one is written. They meet in one task
    anyway, so removing them takes no shuffle or sort of its own.

    ``repartition`` on the partition columns plus the sort key keeps a hot block
    bucket from landing in one task, and each file is sorted, so Parquet min/max
    statistics let lookups by the sort key skip row groups.
    """
    rows = df.repartition(*[F.col(c) for c in partition_by], F.col(sort_keys[0]))
    if unique:
        rows = rows.dropDuplicates(list(dict.fromkeys([*partition_by, *sort_keys, *unique])))
    (
        rows.sortWithinPartitions(*partition_by, *sort_keys)
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def address_messages(addresses: DataFrame, column: str = "address") -> DataFrame:
    """One message per distinct address: NULL key, the address as value."""
    return addresses.select(F.lit(None).cast("string").alias("key"), F.col(column).alias("value")).distinct()


def publish_messages(messages: DataFrame, topic: str | None = None, servers: str | None = None,
                     path: str | None = None) -> DataFrame:
    """Publish ``(key, value)`` to a Kafka topic, or to a JSON file sink where no broker exists."""
    if topic and servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return messages
    if not path:
        raise ValueError("need a Kafka topic and servers, or a file path")
    messages.write.mode("errorifexists").json(path)
    return messages.sparkSession.read.schema(messages.schema).json(path)


def serving_form(df: DataFrame) -> DataFrame:
    """Arrays as ``{a,b}`` text, the form a relational serving store loads."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(F.when(F.col(f.name).isNull(), None).otherwise(
                F.concat(F.lit("{"), F.array_join(f.name, ","), F.lit("}"))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, truncate: bool = True, batchsize: int = 262_144,
               properties: dict | None = None) -> None:
    """Batched relational load; point it at a staging table when readers must not see a partial load."""
    w = serving_form(df).write.format("jdbc").option("url", url).option("dbtable", table).option(
        "batchsize", batchsize).option("truncate", truncate)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode("overwrite" if truncate else "append").save()
