"""Toxic documents and the sentences that make them so, learned from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.languages import LETTERS, is_held_out
from walletlens.llm.staging import written
from walletlens.llm.words import words

BUCKET_BITS = 22
#: Standard errors by which a feature must be more common in toxic documents to count as evidence.
EVIDENCE = 4.5
PREFIX_BYTES = (4, 5, 6)
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True


def sentence_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each word (itself and its beginnings), its sentence, and the sentences' offsets."""
    text = text or b""
    found = words(text.translate(LETTERS), PREFIX_BYTES)
    ends = np.flatnonzero(_SENTENCE_END[np.frombuffer(text, np.uint8)])
    place = np.searchsorted(ends, found.start)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(place))))
    kinds = [found.hash, *(found.prefixes[k] + np.uint64(k << 50) for k in PREFIX_BYTES)]
    buckets = np.stack([k >> np.uint64(64 - BUCKET_BITS) for k in kinds], axis=1).astype(np.int32)
    return buckets, sentence, found.start[first]


@dataclass
class ToxicityModel:
    """Weights of words that speak for toxicity; a sentence with any is toxic with the logistic of their sum."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, buckets: np.ndarray, sentence: np.ndarray, sentences: int) -> np.ndarray:
        sums = np.bincount(sentence, self.weights[buckets].sum(axis=1), minlength=sentences)
        return np.where(sums > 0, 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30))), 0.0)


def noisy_or(scores: np.ndarray) -> float:
    """Chance that at least one sentence is toxic."""
    return float(1 - np.exp(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def _evidence(sample: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Features that clearly more of the ``toxic`` than of the ``clean`` documents of ``sample`` contain, in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for text, marked in zip(batch["text"], batch["toxic"]):
                documents[int(marked), np.unique(sentence_features(text)[0])] += 1
        features = np.flatnonzero(documents.any(axis=0))
        yield pd.DataFrame({"feature": features, "bad": documents[1, features], "good": documents[0, features]})

    counts = sample.mapInPandas(run, "feature int, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = (F.col("bad") + F.col("good")) / (toxic + clean)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean)) + 1e-12
    found = counts.where((F.col("bad") / toxic - F.col("good") / clean) / error >= EVIDENCE).select("feature")
    return np.sort(found.toPandas()["feature"].to_numpy(np.int32))


def _hits(sample: DataFrame, features: np.ndarray) -> pd.DataFrame:
    """Where the documents of ``sample`` contain ``features``: positions in that list, and the sentence of each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                buckets, sentence, _ = sentence_features(text)
                word, kind = np.nonzero(np.isin(buckets, features))
                place = np.searchsorted(features, buckets[word, kind])
                found.append((place.astype(np.int32).tobytes(), sentence[word].astype(np.int32).tobytes()))
            yield pd.DataFrame(found, columns=["feature", "sentence"], index=batch.index).assign(toxic=batch["toxic"])

    return sample.mapInPandas(run, "feature binary, sentence binary, toxic boolean").toPandas()


def fit_noisy_or(features: np.ndarray, feature: np.ndarray, sentence: np.ndarray, doc: np.ndarray, toxic: np.ndarray,
                 passes: int = 300, rate: float = 0.2, decay: float = 1e-4) -> ToxicityModel:
    """Fit sentence weights so that the noisy-or of a document's sentences matches its label.

    ``feature``, ``sentence`` and ``doc`` tell for each hit which of ``features`` it is and where it stands;
    sentences are numbered within their document. Weights stay positive.
    """
    known, place = np.unique(doc.astype(np.int64) << 32 | sentence, return_inverse=True)
    doc = known >> 32
    weight = np.full(len(toxic), 1 / len(toxic))
    params = np.append(np.ones(len(features)), -2.0)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, passes + 1):
        sums = np.bincount(place, params[feature], minlength=len(known)) + params[-1]
        p = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(toxic)))
        pull = weight * np.where(toxic, clean / np.maximum(1 - clean, 1e-6), -1.0)
        by_sentence = pull[doc] * p
        gradient = np.append(np.bincount(feature, by_sentence[place], minlength=len(features)), by_sentence.sum())
        gradient -= decay * params
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        params += rate * (1 - step / passes) * (mean / (1 - 0.9**step)) / (
            np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        params[:-1] = np.maximum(params[:-1], 0.0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[features] = params[:-1]
    return ToxicityModel(weights, float(params[-1]))


def fit_toxicity(labelled: DataFrame, sample_rows: int = 4000) -> ToxicityModel | None:
    """Learn from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1), or return None without both labels.

    About ``sample_rows`` documents are used, up to half of them toxic, chosen by a hash of the id. Their words
    are counted where the texts are; only those that speak for toxicity are brought together for the fit.
    """
    labelled = labelled.where("toxic is not null and text is not null and doc_id is not null")
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy((F.col("toxic") == 1).alias("toxic")).count().collect()}
    if len(counts) < 2:
        return None
    positive = min(counts[True], sample_rows // 2)
    toxic_rate, clean_rate = positive / counts[True], (sample_rows - positive) / counts[False]
    rate = F.when(F.col("toxic") == 1, toxic_rate).otherwise(clean_rate)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_003)) / 1_000_003
    # The first condition needs only the id, so it turns texts away before they are joined with their labels.
    sample = written(labelled.where(draw < max(toxic_rate, clean_rate)).where(draw < rate).select(
        (F.col("toxic") == 1).alias("toxic"), F.col("text").cast("binary").alias("text")), "toxicity-sample")
    drawn = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(drawn) < 2:
        return None
    features = _evidence(sample, drawn[True], drawn[False])
    rows = _hits(sample, features)
    feature, sentence = ([np.frombuffer(b, np.int32) for b in rows[name]] for name in ("feature", "sentence"))
    doc = np.repeat(np.arange(len(rows)), [len(f) for f in feature])
    return fit_noisy_or(features, np.concatenate(feature), np.concatenate(sentence), doc, rows["toxic"].to_numpy(bool))


def score_text(text: bytes | None, model: ToxicityModel | None) -> tuple[float, np.ndarray, np.ndarray]:
    """Score of a text, and the score and byte offset of each of its sentences."""
    buckets, sentence, starts = sentence_features(text)
    each = model.sentence_scores(buckets, sentence, len(starts)) if model else np.zeros(len(starts))
    return noisy_or(each), each, starts


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``sentences``: byte
    offset and score of each sentence that reaches the threshold by itself. Null and wordless texts score 0,
    as does everything when no model could be learned.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, spots = [], []
            for text in batch["text"]:
                score, each, starts = score_text(text, model)
                scores.append(score)
                spots.append([{"start": int(starts[k]), "score": float(each[k])}
                              for k in np.flatnonzero(each >= threshold)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores,
                                "predicted": [int(s >= threshold) for s in scores], "sentences": spots})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "doc_id long, score double, predicted int, sentences array<struct<start: long, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            yield batch.filter(pa.array([score_text(text.as_py(), model)[0] < threshold for text in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on the labelled documents that are not held out."""
    return fit_toxicity(docs.select("doc_id", "text").where(~is_held_out()).join(
        labels.select("doc_id", "toxic"), "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "sentences")
