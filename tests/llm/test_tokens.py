import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from walletlens.llm.tokens import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    tokenizer = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        return TokenCounter(file.read()), tokenizer


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text("ab'stvelrd 12.\n\t éß漢😀", max_size=60)))
def test_counts_match_the_library(both, text):
    counter, tokenizer = both
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_odd_rows(spark, both):
    texts = [None, "", "a<|endoftext|>b", "x" * 3000, "we'll don't 'tis  \n\n end ", "word " * 300_000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for row in count_tokens(docs, FILE).collect():
        text = texts[row["doc_id"]] or ""
        n = len(both[1].encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), n, n > 512)
