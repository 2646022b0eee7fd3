"""Document quality rules with limits that adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.staging import written
from walletlens.llm.words import runs, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: A source with this many documents sets its limits as much by itself as by its language, and a language as much as
#: by all languages. With more documents its own sketch counts for more.
PRIOR_DOCUMENTS = 200
#: A ratio is out of line when it lies above the median by more than this many times the distance from the lower
#: quartile to the median, and by more than the slack of its measure. Junk has high ratios, so it hardly moves either.
SPREADS = 8.0
SLACK = {"word_length": 2.0, "symbol_ratio": 0.1, "duplicate_line_ratio": 0.45, "repeat_ratio": 0.45}


def text_measures(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated three-word windows."""
    text = text or b""
    found = words(text)
    count = len(found.hash)
    continuation = np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
    symbols = sum(text.count(symbol) for symbol in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = runs(found.hash, 3)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(count, bool)
    for k in range(3 if count >= 3 else 0):
        covered[k : k + len(windows)] |= repeated
    chars = int((found.end - found.start).sum()) - continuation
    return count, chars, symbols, len(lines) - len(set(lines)), int(covered.sum())


def measure(docs: DataFrame) -> DataFrame:
    """Base measures of every text with its ``doc_id``, ``lang`` and ``source``; null texts count as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for batch in batches:
            found = pd.DataFrame([text_measures(t) for t in batch["text"]], columns=names, index=batch.index)
            yield pd.concat([batch.drop(columns="text"), found], axis=1)

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"),
    ).mapInPandas(run, "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
                       "n_dup_lines long, n_repeat_words long")


def _ratios() -> dict[str, F.Column]:
    per_word = lambda name: F.col(name) / F.greatest("n_words", F.lit(1))
    return {
        "word_length": per_word("word_chars"), "symbol_ratio": per_word("n_symbols"),
        "duplicate_line_ratio": per_word("n_dup_lines"), "repeat_ratio": per_word("n_repeat_words"),
    }


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each ratio for every ``lang`` and ``source`` among documents that pass the base rules.

    Each group's documents are summarised in one quantile sketch per ratio, and the sketches are merged for
    each language and for all languages. A language's limit lies between its own and that of all languages,
    and a source's between its own and its language's, the nearer to its own the more documents it has.
    As languages differ in word length, a small one's own sketch may raise that limit. A source's limit
    exceeds that of its language by the slack at most, however much of the source is junk.
    """
    ratios = _ratios()
    by_source = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in ratios.items()])
    by_lang = by_source.groupBy(F.col("lang").alias("l")).agg(
        F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in ratios])
    overall = by_lang.agg(*[F.kll_merge_agg_double(f"lang_{name}").alias(f"all_{name}") for name in ratios])
    both = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("l"))).crossJoin(F.broadcast(overall))

    def limit(name: str, sketch: str) -> F.Column:
        middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.25))
        return middle + F.greatest(SPREADS * (middle - low), F.lit(SLACK[name]))

    def blend(own: F.Column, wider: F.Column, count: str) -> F.Column:
        return wider + (own - wider) * F.col(count) / (F.col(count) + PRIOR_DOCUMENTS)

    def chosen(name: str) -> F.Column:
        of_lang, of_all = limit(name, f"lang_{name}"), limit(name, f"all_{name}")
        if name == "word_length":
            of_all = F.greatest(of_all, of_lang)
        of_lang = blend(of_lang, of_all, "lang_n")
        return blend(F.least(limit(name, name), of_lang + SLACK[name]), of_lang, "n").alias(f"max_{name}")

    return both.select("lang", "source", *[chosen(name) for name in ratios])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed base rules and by limits learned from documents like it.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. Returns one row
    per input row: ``doc_id``, the base measures, ``base_failed`` and ``kept``. Null and wordless texts have
    no words and fail. Null languages and sources form groups of their own.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = written(measure(docs).withColumn("base_failed", failed), "quality")
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    fits = F.lit(True)
    for name, ratio in _ratios().items():
        fits &= F.coalesce(ratio <= F.col(f"max_{name}"), F.lit(True))
    return measured.join(
        limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")),
        "left",
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             (~F.col("base_failed") & fits).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"))
