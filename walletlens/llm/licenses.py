"""Licence notices in texts, found through a positional index of the rarest words of known notices."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.words import words


class Notice(NamedTuple):
    """Words of a notice and the ``phrase`` of it that a text must hold for the ``label``."""

    label: str
    text: str
    phrase: str


#: Phrases of which every place is reported.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
#: Opening words and usual short forms of common licence notices.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the "
           "license is distributed on an as is basis", "distributed on an as is basis"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met", "source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
           "hereby granted", "with or without fee"),
    Notice("mit", "released under the mit license", "the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files", "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "released into the public domain"),
]
#: How many of a notice's rarest words are indexed, and which share of their weight a text must have in place.
RARE_WORDS = 6
LEAST_MATCH = 0.6

#: Bytes that part words are blank, and A to Z in lower case. Digits, letters and bytes beyond ASCII make words.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_hashes(text: bytes) -> np.ndarray:
    return words(text.translate(LETTERS)).hash


class NoticeIndex:
    """Postings of each notice's rarest words: which notice has the word, and at which place.

    ``rarity`` maps the hash of every word of the notices to its inverse document frequency.
    """

    def __init__(self, notices: list[Notice], rarity: dict[int, float]):
        postings = []
        for k, notice in enumerate(notices):
            found = word_hashes(notice.text.encode()).tolist()
            rarest = sorted(range(len(found)), key=lambda at: (-rarity[found[at]], at))[:RARE_WORDS]
            total = sum(rarity[found[at]] for at in rarest)
            postings += [(found[at], k, at, rarity[found[at]] / total) for at in rarest]
        postings.sort()
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.notice, self.place = (np.array([p[k] for p in postings], np.int64) for k in (1, 2))
        self.weight = np.array([p[3] for p in postings])
        self.phrases = [word_hashes(notice.phrase.encode()) for notice in notices]
        self.phrase_at = [self._find(word_hashes(n.text.encode()), p) for n, p in zip(notices, self.phrases)]

    @staticmethod
    def _find(text: np.ndarray, phrase: np.ndarray) -> int:
        return next(k for k in range(len(text)) if np.array_equal(text[k : k + len(phrase)], phrase))

    def places(self, text: np.ndarray) -> list[tuple[int, int, float]]:
        """Notice, first word and match of every place where enough rare words and the key phrase stand in order.

        The place of a rare word in the text, less its place in the notice, tells where the notice would
        start. Postings that agree on the start add up their weights.
        """
        first, last = np.searchsorted(self.word, text, "left"), np.searchsorted(self.word, text, "right")
        hits = np.flatnonzero(last > first)
        times = (last - first)[hits]
        at = np.repeat(hits, times)
        posting = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first[hits], times)
        # Only the last part of a notice may be in the text, so it can start before the text does.
        ahead = int(self.place.max(initial=0))
        span = ahead + len(text) + 1
        key = self.notice[posting] * span + at - self.place[posting] + ahead
        found, group = np.unique(key, return_inverse=True)
        match = np.bincount(group, self.weight[posting], len(found))
        places = []
        for k in np.flatnonzero(match >= LEAST_MATCH - 1e-9):
            notice, start = int(found[k] // span), int(found[k] % span) - ahead
            phrase, begin = self.phrases[notice], start + self.phrase_at[notice]
            if begin >= 0 and np.array_equal(text[begin : begin + len(phrase)], phrase):
                places.append((notice, start, min(1.0, float(match[k]))))
        return places


def word_rarity(docs: DataFrame, notices: list[Notice]) -> dict[int, float]:
    """Inverse document frequency over all texts of ``docs`` for each word of the notices."""
    known = np.unique(np.concatenate([word_hashes(notice.text.encode()) for notice in notices]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, texts = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                counts += np.isin(known, word_hashes(text))
            texts += len(batch)
        yield pd.DataFrame({"word": range(-1, len(known)), "texts": [texts, *counts]})

    found = docs.where("text is not null").select(F.col("text").cast("binary").alias("text")).mapInPandas(
        run, "word int, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    texts = {row["word"]: row["texts"] for row in found}
    total = texts.get(-1, 0)
    return {int(word): float(np.log((total + 2) / (texts.get(k, 0) + 1))) for k, word in enumerate(known)}


def license_notices(docs: DataFrame, phrases: list[Notice] = PHRASES, notices: list[Notice] = NOTICES) -> DataFrame:
    """Licence notices in every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrase_places`` (first words of the places of
    ``phrases``), ``phrase_labels``, ``labels`` (of phrases and notices) and ``score``, the best match of a
    notice's rare words, from 0 to 1. A place of a phrase has all of its words in order. Null texts are empty.

    How rare a word is gets counted over all texts first, so each notice is looked up by the words that
    tell most about it.
    """
    known = phrases + notices
    index = NoticeIndex(known, word_rarity(docs, known))

    schema = pa.schema({"n_words": pa.int64(), "phrase_places": pa.list_(pa.int64()), "phrase_labels": pa.list_(pa.string()),
                        "labels": pa.list_(pa.string()), "score": pa.float64()})

    def judge(text: bytes) -> dict:
        text = word_hashes(text)
        found = index.places(text)
        exact = [(known[k].label, start) for k, start, _ in found if k < len(phrases)]
        return {"n_words": len(text), "phrase_places": sorted(start for _, start in exact),
                "phrase_labels": sorted({label for label, _ in exact}), "labels": sorted({known[k].label for k, *_ in found}),
                "score": max((match for *_, match in found), default=0.0)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_pylist([judge(text.as_py()) for text in batch["text"]], schema)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *rows.columns], ["doc_id", *schema.names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, phrase_places array<long>, phrase_labels array<string>, labels array<string>, "
             "score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    places = F.col("phrase_places")
    return license_notices(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
