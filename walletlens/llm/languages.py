"""Language identification with error-correcting output codes over letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 4096
PIECE_BYTES = 1 << 20
UNDETERMINED = "und"

LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def profile(text: bytes) -> np.ndarray:
    """Unit-length vector of the square roots of hashed two- and three-byte letter sequences."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), PIECE_BYTES):
        codes = np.frombuffer(text[at : at + PIECE_BYTES + 2].translate(LETTERS), np.uint8).astype(np.uint32)
        pairs = (codes[:-1] << np.uint32(8)) | codes[1:]
        for grams in (pairs + np.uint32(1 << 24), (pairs[:-1] << np.uint32(8)) | codes[2:]):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(classes: int) -> np.ndarray:
    """A +1/-1 codeword for each class, far apart from each other.

    Up to seven classes get every way to split them in two; more get random splits, the best of many
    draws by the smallest distance between two codewords.
    """
    if classes <= 7:
        splits = np.arange(1, max(2, 2 ** (classes - 1)))
        return np.array([1 - 2 * ((splits >> k) & 1) for k in range(classes)])
    bits, rng = 12 * int(np.ceil(np.log2(classes))), np.random.default_rng(1)
    draws = [rng.choice([-1, 1], (classes, bits)) for _ in range(50)]
    return max(draws, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(classes)))


@dataclass
class LanguageModel:
    """One linear classifier for each bit of the languages' codewords."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def posteriors(self, profiles: np.ndarray) -> np.ndarray:
        """Loss-weighted decoding: how well each codeword fits the bits' margins, as shares of one."""
        margins = profiles @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        fit = -(losses * self.trust[None]).sum(axis=2)
        shares = np.exp(fit - fit.max(axis=1, keepdims=True))
        return shares / shares.sum(axis=1, keepdims=True)


def fit_bits(profiles: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 300) -> LanguageModel:
    """Fit all bit classifiers at once by accelerated gradient descent on the logistic loss."""
    code = codewords(len(languages))
    target = code[labels].astype(np.float32)
    share = np.bincount(labels, minlength=len(languages))[labels]
    row_weight = (1 / share / len(languages)).astype(np.float32)[:, None]
    data = np.hstack([profiles, np.ones((len(profiles), 1), np.float32)])
    weights = ahead = np.zeros((data.shape[1], code.shape[1]), np.float32)
    for step in range(passes):
        margins = data @ ahead
        pull = data.T @ (row_weight * target / (1 + np.exp(np.clip(target * margins, -30, 30))))
        moved = ahead + 2 * (pull - 1e-5 * ahead)
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    right = ((data @ weights) * target > 0).astype(float)
    accuracy = np.array([right[labels == k].mean(axis=0) for k in range(len(languages))]) + 1e-6
    trust = accuracy / accuracy.mean(axis=1, keepdims=True)
    return LanguageModel(languages, code, weights[:-1], weights[-1], trust)


def fit_languages(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel | None:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``, or return None if none has a language.

    The fit uses about ``sample_rows`` rows, shared out evenly over all languages, and about 8 of each
    language at least. Rows are chosen by a hash of the id.
    """
    labelled = labelled.where("lang is not null and text is not null and doc_id is not null")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    each = max(8, sample_rows // len(counts))
    rate = F.element_at(F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, each / r["count"]))]),
                        F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_003)) / 1_000_003

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "profile": [
                profile(t).astype(np.float16).tobytes() for t in batch["text"]]})

    rows = (labelled.where(draw < rate).select("lang", F.col("text").cast("binary").alias("text"))
            .mapInPandas(run, "lang string, profile binary").toPandas())
    if rows.empty:
        return None
    languages = sorted(set(rows["lang"]))
    profiles = np.stack([np.frombuffer(p, np.float16) for p in rows["profile"]]).astype(np.float32)
    return fit_bits(profiles, np.searchsorted(languages, rows["lang"].to_numpy(str)), languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None, ambiguous_gap: float = 0.2) -> DataFrame:
    """Predict the language of every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``lang_pred``, ``score`` (share of the nearest codeword's fit) and ``ambiguous``
    (the runner-up comes within ``ambiguous_gap``). Null texts and texts without a letter are ``und`` with
    score 0, as is everything when no model could be learned.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, score, gap = [UNDETERMINED] * len(batch), np.zeros(len(batch)), np.zeros(len(batch))
            for row in np.flatnonzero(batch["readable"]) if model else []:
                shares = model.posteriors(profile(batch["text"].iloc[row])[None])[0]
                order = np.argsort(-shares, kind="stable")
                lang[row], score[row] = model.languages[order[0]], shares[order[0]]
                gap[row] = shares[order[0]] - (shares[order[1]] if len(order) > 1 else 0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": lang, "score": score,
                                "ambiguous": gap < ambiguous_gap})

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"),
    ).mapInPandas(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def is_held_out() -> F.Column:
    """Every fifth document by checksum of its id is kept away from learning; so are those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
