"""Web archives: write pages as WARC records and read archives back whatever their payloads contain."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.staging import written
from walletlens.sources.store import TableStore

#: Start of every record, whichever version of the format it has.
MAGIC = "WARC/1."
RECORD_END = "\r\n\r\n"
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, fetched: datetime | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` as WARC records, one gzip archive per task.

    ``fetched`` dates all records, by default now.

    Payloads are the html in UTF-8, empty for null. Of pages with equal payloads of at least 100 bytes, the
    one with the smallest id has the payload and the others refer to it. A page without an id is always
    written whole.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest, size = F.sha2("html", 256), F.octet_length("html")
    known = pages.where((size >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull()).select(
        "page_id", digest.alias("digest"))
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = known.join(first.where("refers_to < last"), "digest").where("page_id != refers_to").select(
        "page_id", "refers_to").distinct()
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit(RECORD_END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    date = (fetched or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(f"{MAGIC}1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(urn("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.lit(date)), line("WARC-Refers-To", urn("refers_to")),
        line("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(RECORD_END))
    pages.join(revisits, "page_id", "left").select(F.concat(header, block)).write.option(
        "lineSep", RECORD_END).option("compression", "gzip").text(path)


def _field(header: Column, name: str, pattern: str = r"[^\r]*") -> Column:
    found = F.regexp_extract(header, rf"(?i)(?:^|\n){name}:[ \t]*({pattern})(?:\r|$)", 1)
    return F.when(found != "", found)


def _candidates(path: str, spark: SparkSession) -> DataFrame:
    """Everything between two magics of an archive, numbered in the order of the file.

    Gzip archives are read by one task each, so numbers follow the file's order.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                        "value", F.substring_index("value", RECORD_END, 1).alias("header"))


def _entered(segments: DataFrame) -> DataFrame:
    """Segments that the chain from the start of their file enters, with the offset where it does.

    ``segments`` are stretches of records that follow each other, with the segment ``jump`` and offset
    ``next`` where their last record ends. Each round doubles the length of the known jumps.
    """
    jumps = written(segments.select("file", "segment", "jump"), "jumps")
    reached = written(segments.where("segment = 0").select("file", "segment"), "reached")
    count = reached.count()
    while True:
        more = reached.join(jumps, ["file", "segment"]).where("jump is not null").select(
            "file", F.col("jump").alias("segment"))
        reached = written(reached.unionByName(more).distinct(), "reached")
        if reached.count() == count:
            break
        count = reached.count()
        ahead = jumps.select("file", F.col("segment").alias("jump"), F.col("jump").alias("further"))
        jumps = written(jumps.where("jump is not null").join(ahead, ["file", "jump"]).select(
            "file", "segment", F.col("further").alias("jump")), "jumps")
    landings = segments.join(reached, ["file", "segment"]).where("jump is not null").select(
        "file", F.col("jump").alias("segment"), F.col("next").alias("entry"))
    return landings.unionByName(segments.where("segment = 0").select(
        "file", "segment", F.lit(0).cast("long").alias("entry"))).groupBy("file", "segment").agg(F.min("entry").alias("entry"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzip archives at ``path``: ``header``, ``http`` (its header) and ``payload``.

    A record starts with a magic line, but a payload may contain that line too, or even whole records. So
    each candidate start names the offset of its successor, and only candidates that the chain from the
    start of the file reaches are records; the rest is payload of the record before. Candidates that follow
    each other without a break are folded into segments first, so the jumps run over the breaks alone.
    """
    lines = _candidates(path, spark)
    length = F.octet_length("value").cast("long") + len(MAGIC)
    content = _field(F.col("header"), "Content-Length", r"\d{1,18}").cast("long")
    marks = written(lines.select(
        "file", "line", length.alias("length"),
        (F.octet_length("header") + len(MAGIC) + content + 2 * len(RECORD_END)).alias("span")), "marks")
    by_line = Window.partitionBy("file").orderBy("line")
    before = by_line.rowsBetween(Window.unboundedPreceding, -1)
    placed = marks.withColumn("offset", F.sum("length").over(before) - len(MAGIC)).where("offset is not null").withColumn(
        "next", F.col("offset") + F.col("span"))
    follows = F.coalesce(F.lag("next").over(by_line) == F.col("offset"), F.lag("line").over(by_line).isNull())
    placed = written(placed.withColumn("segment", F.sum(F.when(follows, 0).otherwise(1)).over(by_line)), "placed")

    ends = placed.groupBy("file", "segment").agg(F.max_by("next", "line").alias("next"))
    targets = placed.select("file", F.col("offset").alias("next"), F.col("segment").alias("jump"))
    segments = written(ends.join(targets, ["file", "next"], "left"), "segments")
    broken = segments.where("segment > 0").select("file").distinct()
    entries = _entered(segments.join(broken, "file", "left_semi"))

    checked = placed.join(broken, "file", "left_semi").join(entries, ["file", "segment"], "left")
    start = F.when(F.col("offset") >= F.col("entry"), F.col("line"))
    owned = checked.withColumn("owner", F.last(start, ignorenulls=True).over(by_line))
    pieces = written(owned.withColumn("parts", F.count("*").over(Window.partitionBy("file", "owner"))).where(
        "parts > 1").select("file", "line", "owner"), "pieces")

    texts = lines.select("file", "line", "value").join(pieces, ["file", "line"], "left").where(
        "value != '' or owner is not null")
    whole = texts.where("owner is null").select("value")
    joined = texts.where("owner is not null").groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("line", "value"))).alias("parts")).select(
        F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    after = lambda text: F.expr(f"substring({text}, instr({text}, '\\r\\n\\r\\n') + 4)")
    return (
        whole.unionByName(joined)
        .select(F.substring_index("value", RECORD_END, 1).alias("header"), after("value").alias("block"))
        .select("header", F.substring_index("block", RECORD_END, 1).alias("http"), after("block").alias("payload"))
        .withColumn("payload", F.expr("left(payload, length(payload) - 4)"))
    )


def page_records(records: DataFrame) -> DataFrame:
    """Page id, payload size and digest, record type and referred page of each record."""
    page = lambda name: _field(F.col("header"), name, r"<urn:page:-?\d+>")
    number = lambda name: F.regexp_extract(page(name), r"-?\d+", 0).cast("long")
    revisit = _field(F.col("header"), "WARC-Type") == "revisit"
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.when(revisit, _field(F.col("http"), "Content-Length").cast("long")).otherwise(
            F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(_field(F.col("header"), "WARC-Payload-Digest"), ":", -1)).otherwise(
            F.sha2("payload", 256)).alias("payload_digest"),
        _field(F.col("header"), "WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    path = TableStore(spark).scratch("archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return page_records(read_archives(spark, path))
