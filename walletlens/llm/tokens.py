"""Exact token counts of whole texts from a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from walletlens.llm.words import BASE, PIECE_BYTES, mix, powers

PIECE_CHARS = PIECE_BYTES
#: States kept before the transducer starts afresh; a bound on memory, not on texts.
MOST_STATES = 400_000
CACHE_BITS = 21

_LETTER, _NUMBER, _OTHER, _SPACE, _BLANK = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: A place where a chunk can end: the next character, a lone space, always starts a new chunk's first word.
_CUT = re.compile(r"\S(?= \S)")


@lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    """Letter, number, other, space or other white space, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    out[[9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _BLANK
    out[32] = _SPACE
    return out


def word_starts(codes: np.ndarray) -> np.ndarray:
    """Where the pre-tokenizer's words start in a non-empty text, given as code points.

    A word is a run of letters, numbers or other characters, with a space before it if there is one. White
    space before a word is a word of its own, without the last character. An apostrophe that does not
    follow another sign or a space starts a contraction, which ends before further letters. So a start
    depends on its neighbours only, and chunks of a text can be read side by side.
    """
    kind = _char_classes()[codes]
    white = kind >= _SPACE
    starts = np.ones(len(codes), bool)
    starts[1:] = (kind[1:] != kind[:-1]) & ~(white[1:] & white[:-1]) & (kind[:-1] != _SPACE)
    last_white = white[1:-1] & white[:-2] & ~white[2:]
    starts[1:-1] |= last_white
    for at in np.flatnonzero(codes == 39):
        if at and kind[at - 1] in (_OTHER, _SPACE):
            continue
        after = "".join(map(chr, codes[at + 1 : at + 3]))
        found = next((c for c in _CONTRACTIONS if after.startswith(c)), None)
        if found:
            starts[at + 1] = False
            if at + 1 + len(found) < len(codes):
                starts[at + 1 + len(found)] = True
    return np.flatnonzero(starts)


class Transducer:
    """A byte-pair encoder whose transitions say by how many tokens each further byte changes the count.

    The last token of the encoding of a prefix is the one vocabulary entry that fits the last token before
    it, where two tokens fit if encoding their joined bytes gives these two again. So a state needs, for
    each place from which a token could still grow, its node in the vocabulary's trie, the last token
    before it, and how many tokens the prefix has gained since. States are worked out when first reached.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        letters = sorted(pre_tokenizers.ByteLevel.alphabet())
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shifted = [b for b in range(256) if b not in plain]
        self.letter = {**{b: chr(b) for b in plain}, **{b: chr(256 + k) for k, b in enumerate(shifted)}}
        if sorted(self.letter.values()) != letters:
            raise ValueError("the tokenizer does not spell bytes as a byte-level one does")
        byte = {c: b for b, c in self.letter.items()}
        self.trie: list[dict[int, int]] = [{}]
        self.token: list[bytes | None] = [None]
        for spelled in tokenizer.get_vocab(with_added_tokens=False):
            if set(spelled) <= byte.keys():
                self._add(bytes(byte[c] for c in spelled))
        self.forget()

    def _add(self, token: bytes) -> None:
        node = 0
        for b in token:
            if b not in self.trie[node]:
                self.trie[node][b] = len(self.trie)
                self.trie.append({})
                self.token.append(None)
            node = self.trie[node][b]
        self.token[node] = token

    def forget(self) -> None:
        start = ((0, b"", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def _fit(self, before: bytes, token: bytes) -> bool:
        pair = (before, token)
        if pair not in self.fits:
            found = self.model.tokenize("".join(self.letter[b] for b in before + token))
            self.fits[pair] = len(found) == (2 if before else 1) and len(found[-1].value) == len(token)
        return self.fits[pair]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(self.trie[node][byte], last, gained) for node, last, gained in self.states[state]
                 if byte in self.trie[node]]
        token, change = next((self.token[node], gained + 1) for node, last, gained in grown
                             if self.token[node] is not None and self._fit(last, self.token[node]))
        reached = (*((node, last, gained - change) for node, last, gained in grown if self.trie[node]), (0, token, 0))
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
        self.steps[state << 8 | byte] = out = (self.numbers[reached], change)
        return out

    def count(self, word: bytes) -> int:
        """Tokens of one word: the sum of the changes along its path."""
        if len(self.states) > MOST_STATES:
            self.forget()
        state = total = 0
        for byte in word:
            state, change = self.steps.get(state << 8 | byte) or self._step(state, byte)
            total += change
        return total


class TokenCounter:
    """Counts tokens of texts, remembering the counts of recent words in a table of fixed size."""

    def __init__(self, definition: str):
        self.transducer = Transducer(definition)
        special = self.transducer.special
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known = np.zeros(1 << CACHE_BITS, np.uint64)
        self.counts = np.zeros(1 << CACHE_BITS, np.int32)

    def _chunk(self, text: str) -> int:
        """Tokens of a chunk that starts at a word start: its word counts, added up."""
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        starts = word_starts(codes)
        ends = np.append(starts[1:], len(codes))
        size = max(PIECE_CHARS, 1 << len(codes).bit_length())
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers(size, BASE)[: len(codes)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(size, pow(BASE, -1, 2**64))[starts])
        slots = hashes >> np.uint64(64 - CACHE_BITS)
        counts = self.counts[slots]
        for k in np.flatnonzero(self.known[slots] != hashes):
            slot = slots[k]
            if self.known[slot] != hashes[k]:
                self.counts[slot] = self.transducer.count(text[starts[k] : ends[k]].encode("utf-8", "replace"))
                self.known[slot] = hashes[k]
            counts[k] = self.counts[slot]
        return int(counts.sum())

    def count(self, text: str) -> int:
        """Tokens of ``text``. A special token's string counts as that token."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            at = 0
            while at < len(part):
                cut = _CUT.search(part, at + PIECE_CHARS)
                stop = cut.end() if cut else len(part)
                total += self._chunk(part[at:stop])
                at = stop
        return total


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer, kept by each Python worker."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``tokenizer_file`` is a byte-level BPE definition for the ``tokenizers`` library, read on the Spark
    driver. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), as the
    library counts them without adding special tokens. Null texts count as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(definition)
        for batch in batches:
            counts = [counter.count(text) if text else 0 for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counts,
                                "over_limit": [n > limit for n in counts]})

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    ).mapInPandas(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token counts of every document; ``folder`` of the tokenizer defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
