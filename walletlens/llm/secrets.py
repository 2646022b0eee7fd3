"""Secrets in every version of every text, each distinct content scanned once per rule version."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.staging import written
from walletlens.sources.store import TableStore


class Rule(NamedTuple):
    """A kind of secret. A match counts if its ``group`` (0: all of it) has ``least`` characters or more.

    ``hint`` is a cheaper pattern that every text with a match also matches. Raise ``version`` whenever the
    rule changes, so that contents scanned before are scanned again for it.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    hint: str

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = [
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8, r"(?i)passw|secret|token|api_?key"),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16, r"AKIA[A-Z0-9]{12}"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32, r"[0-9a-f]{32}"),
]
MORE_RULES = [
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, "-----BEGIN "),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1, r"eyJ[A-Za-z0-9_-]{8}"),
]
RULES = BASE_RULES + MORE_RULES
_FINDING = "struct<start: int, rank: int, kind: string, end: int>"
_MATCHES = "array<struct<rule: string, place: int, gap: int, size: int, counted: int>>"


def find_matches(text: Column, rule: Rule) -> Column:
    """All leftmost non-overlapping matches of ``rule``: their place in order, size, and the gap before each.

    Each repetition of the pattern takes in the gap before the match, so the lengths of gaps and matches
    add up to the offsets.
    """
    pattern = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    lengths = [F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length) for group in (1, 2, 2 + rule.group)]
    parts = F.arrays_zip(*[part.alias(name) for part, name in zip(lengths, ("gap", "size", "counted"))])
    found = F.transform(parts, lambda part, place: F.struct(
        F.lit(rule.id).alias("rule"), place.alias("place"), part["gap"].alias("gap"), part["size"].alias("size"),
        part["counted"].alias("counted")))
    return F.when(text.rlike(rule.hint), found).otherwise(F.array()).cast(_MATCHES)


def blob_id(content: Column) -> Column:
    """Address of a content: its SHA-256; null content counts as empty."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def scan_new(contents: DataFrame, ledger: DataFrame | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """Ledger rows for the contents and rule versions that ``ledger`` has not seen.

    ``contents`` has a string column ``content``, one row for each version of each text. A ledger row holds
    a ``blob``, the ids of the ``rules`` it was scanned with, and the ``findings`` of these rules. Repeated
    contents are scanned once, and blobs that all rules have seen are not scanned at all.
    """
    blobs = contents.select(blob_id(F.col("content")).alias("blob"),
                            F.coalesce("content", F.lit("")).alias("content")).dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    due = F.array_except(F.array(*[F.lit(rule.id) for rule in rules]), F.col("seen"))
    found = [F.when(~F.array_contains("seen", rule.id), find_matches(F.col("content"), rule)).otherwise(
        F.array().cast(_MATCHES)) for rule in rules]
    matches = blobs.where(F.size(due) > 0).select("blob", due.alias("rules"), F.inline_outer(F.concat(*found)))
    upto = Window.partitionBy("blob", "rule").orderBy("place")
    least = F.element_at(F.create_map(*[F.lit(v) for rule in rules for v in (rule.id, rule.least)]), F.col("rule"))
    finding = F.struct("rule", (F.col("end") - F.col("size")).cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    return matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto)).groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("counted") >= least, finding)).alias("findings"))


def secrets_by_path(versions: DataFrame, ledger: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Findings of the current ``rules`` for every row of ``versions``, found by the blob of its ``content``.

    Adds ``findings``, sorted by start and then by the order of ``rules``, and empty where there are none. What
    other versions of a rule found is left out. A column of that name in ``versions`` is replaced.
    """
    versions = versions.drop("findings")
    rank = F.array_position(F.array(*[F.lit(rule.id) for rule in rules]), F.col("f.rule")).cast("int") - 1
    kind = F.substring_index("f.rule", "@", 1)
    hits = (ledger.where(F.size("findings") > 0).select("blob", F.explode("findings").alias("f")).where(rank >= 0)
            .select("blob", F.struct(F.col("f.start").alias("start"), rank.alias("rank"), kind.alias("kind"),
                                     F.col("f.end").alias("end")).cast(_FINDING).alias("f")).distinct()
            .groupBy("blob").agg(F.array_sort(F.collect_list("f")).alias("findings")))
    return versions.join(hits, blob_id(versions["content"]) == hits["blob"], "left").select(
        versions["*"], F.coalesce(hits["findings"], F.array().cast(f"array<{_FINDING}>")).alias("findings"))


def scan(versions: DataFrame, ledger_path: str | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """Secrets of every row of ``versions``, found by content.

    ``ledger_path`` names a Parquet folder that remembers scans between runs; new rows are appended to it.
    It may serve any number of tables, as contents are known by their hash. Without one, everything is scanned.
    """
    spark, content = versions.sparkSession, versions.select("content")
    if ledger_path is None:
        return secrets_by_path(versions, written(scan_new(content, rules=rules), "ledger"), rules)
    folder = spark._jvm.org.apache.hadoop.fs.Path(ledger_path)
    known = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    scan_new(content, spark.read.parquet(ledger_path) if known else None, rules).write.mode("append").parquet(ledger_path)
    return secrets_by_path(versions, spark.read.parquet(ledger_path), rules)


def shared_ledger(spark: SparkSession) -> str:
    """The ledger that all runs on this cluster's shared folder keep together."""
    return TableStore(spark).table_path("secret_ledger")


def describe(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each finding; findings that overlap share one mark."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(state: Column, found: Column) -> Column:
        apart = found["start"] >= state["at"]
        before = text.substr(state["at"] + 1, found["start"] - state["at"])
        pieces = F.when(apart, F.concat(state["pieces"], F.array(before, F.lit(mark)))).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], found["end"]).alias("at"), pieces.alias("pieces"))

    def finish(state: Column) -> Column:
        rest = text.substr(state["at"] + 1, F.length(text))
        return F.concat(F.array_join(state["pieces"], ""), rest)

    return F.when(F.size(findings) > 0, F.aggregate(findings, begin, step, finish)).otherwise(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document. Contents that an earlier run scanned are not read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.col("text").alias("content"))
    of = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_RULES))
    return scan(docs, shared_ledger(spark)).select("doc_id", *[of(rule.kind) for rule in BASE_RULES],
                             F.sha2(describe(base), 256).alias("base_sha256"), describe(F.col("findings")).alias("spans"))
