"""Mix sources to target weights along a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from walletlens.llm.staging import written
from walletlens.llm.words import WORD

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 256
#: Slots and shuffled documents are summed in this many ranges per source, so no task holds a whole source.
RANGES = 1024
_POINTS_PER_ROW = 4096


def running_total(rows: DataFrame, group: str, part: str, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``part`` numbers consecutive ranges of the order within a group. Only a range is ever sorted in one
    task; the sums of whole ranges are added up separately.
    """
    parts = rows.groupBy(group, part).agg(F.sum(value).alias("part_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, part, F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, [group, part]).withColumn(
        "before", F.col("parts_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("parts_before")


def source_targets(sized: DataFrame) -> DataFrame:
    """Words to take from each source, from the ``source`` and ``size`` of every document.

    Sources, ordered by code point with null last, weigh 5, 2, 1, repeating, and share the sum of all sizes.
    No target exceeds three times its source; the excess goes to the others by weight until none is above.
    Each round needs two sums only. Source totals, one row per source, are ordered in one task.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") - 1) % len(WEIGHTS) + 1)
    sources = written(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", number)
        .withColumn("weight", weight.cast("double")), "sources")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, most = (total or 0) / (weights or 1), MOST_PASSES * F.col("source_size")
    while True:
        full = most <= level * F.col("weight")
        fixed, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = ((total or 0) - (fixed or 0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(most.cast("double"), level * F.col("weight")))
        level = raised


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Give every slot of the schedule to a source and rank the slots of each source.

    The targets divide the unit interval. Slot i takes the source at the i-th van der Corput point, i's
    bits mirrored behind the point, so any stretch of the schedule has nearly the target proportions. With
    a power of two of slots, each point of the grid is met once, so a source's slots are found by listing
    its grid points. A source too small to catch a point gets one slot at the end.
    """
    bits = slots.bit_length() - 1
    upto = F.sum("target").over(Window.orderBy("number"))
    total = F.sum("target").over(Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    cut = lambda words: F.round(words / F.col("total") * slots).cast("long")
    cuts = sources.where("round(target) > 0").withColumn("upto", upto).withColumn("total", total).select(
        "number", cut(F.col("upto") - F.col("target")).alias("low"), cut(F.col("upto")).alias("high"))
    rows = cuts.where("low < high").select(
        "number", "low", "high",
        F.explode(F.expr(f"sequence(low div {_POINTS_PER_ROW}, (high - 1) div {_POINTS_PER_ROW})")).alias("row"))
    points = rows.repartition("number", "row").select("number", F.explode(F.expr(
        f"sequence(greatest(low, row * {_POINTS_PER_ROW}), least(high, (row + 1) * {_POINTS_PER_ROW}) - 1)")).alias("point"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    placed = points.select("number", mirrored.alias("slot")).unionByName(
        cuts.where("low = high").select("number", (F.col("number") + slots).cast("long").alias("slot")))
    placed = placed.withColumn("part", F.expr(f"slot div {max(1, slots // RANGES)}"))
    return running_total(placed, "number", "part", ["slot"], F.lit(1)).select(
        "number", "slot", F.col("before").alias("rank"))


def mix_sources(docs: DataFrame, keep: tuple[str, ...] = (), block_words: int = BLOCK_WORDS,
                seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` (``doc_id``, ``text``, ``source``) to their targets.

    Returns ``sized`` and ``pieces``. ``sized`` has for each document a ``row`` number, ``doc_id``, ``size``
    in words, ``source``, ``source_size``, ``target`` and the columns named in ``keep``. ``pieces`` says what
    the mix takes, in the order of ``slot``: ``row``, ``first_word`` and ``n_words``.

    The documents of a source follow each other in a shuffled order, up to three times over. This stream is
    cut into blocks of equal length, and the n-th slot of the source takes the n-th block. The same rows
    give the same mix. Null texts and texts without words have size 0 and are never taken; null is a source.
    """
    counted = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"), *keep), "sizes")
    targets = written(source_targets(counted), "targets")
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = 1 << max(1, words // block_words).bit_length()
    plan = schedule(targets, slots)
    shares = plan.groupBy("number").agg(F.count("*").alias("slots"))
    sources = written(targets.join(shares, "number", "left").withColumn("taken", F.round("target").cast("long"))
                      .withColumn("block", F.ceil(F.col("taken") / F.col("slots"))), "shares")
    sized = counted.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")

    stream = running_total(
        sized.where("size > 0 and taken > 0").select("row", "number", "size", "source_size", "taken", "block", "draw",
                                                     F.shiftrightunsigned("draw", 54).alias("part")),
        "number", "part", [F.shiftrightunsigned("draw", 1), "draw", "row"], F.col("size"))
    passes = stream.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))).alias("pass")).select(
        "row", "number", "block", (F.col("pass") * F.col("source_size") + F.col("before")).alias("start"), "size", "taken",
    ).where("start < taken").withColumn("stop", F.least(F.col("start") + F.col("size"), "taken"))
    cut = passes.select("*", F.explode(F.expr("sequence(start div block, (stop - 1) div block)")).alias("rank"))
    first = F.greatest("start", F.col("rank") * F.col("block"))
    last = F.least("stop", (F.col("rank") + 1) * F.col("block"))
    pieces = cut.select("number", "rank", "row", (first - F.col("start")).alias("first_word"),
                        (last - first).alias("n_words"))
    return (sized.select("row", "doc_id", "source", "size", "source_size", "target", *keep),
            pieces.join(plan, ["number", "rank"]).select("slot", "row", "first_word", "n_words"))


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The training mix itself: one row per piece of text, to be read in the order of ``slot``.

    Returns ``slot``, ``doc_id``, ``source``, ``first_word``, ``n_words`` and ``text``, the words with the white
    space that follows each.
    """
    sized, pieces = mix_sources(docs, keep=("text",))
    taken = pieces.groupBy("row").agg(F.collect_list(F.struct("slot", "first_word", "n_words")).alias("pieces"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform("pieces", lambda p: F.struct(
        p["slot"].alias("slot"), p["first_word"].alias("first_word"), p["n_words"].alias("n_words"),
        F.array_join(F.slice(F.col("words"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))
    return (sized.select("row", "doc_id", "source", "text").join(taken, "row").withColumn("words", words)
            .select("doc_id", "source", F.inline(cut)).select("slot", "doc_id", "source", "first_word", "n_words", "text"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its size and its source's size and target."""
    sized, pieces = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
