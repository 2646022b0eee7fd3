import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from pyspark.sql import functions as F

from walletlens.llm.quality import adaptive_limits, measure, quality_verdicts, text_measures

WORDS = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    words = re.findall(WORDS, text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORDS, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@given(st.text("ab #|\n\t\x0b\x1f é漢 😀", max_size=80))
def test_measures_match_plain_counting(text):
    assert text_measures(text.encode()) == plain_measures(text)


SCHEMA = "doc_id long, text string, lang string, source string"


def usual_text(k):
    return " ".join(f"word{(k * 37 + j) % 900}" for j in range(80))


def symbol_text(k):
    """Made up for the test: words drowned in symbols."""
    return " ".join(f"word{(k * 37 + j) % 900}###" for j in range(80))


def test_a_source_full_of_junk_does_not_set_its_own_limit(spark):
    rows = [(k, usual_text(k), "en", f"clean{k % 3}") for k in range(900)]
    for source, junk in (("third", 100), ("most", 210)):
        start = len(rows)
        rows += [(start + k, symbol_text(k) if k < junk else usual_text(k), "en", source) for k in range(300)]
    kept = {r["doc_id"] for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {k for k, text, _, _ in rows if "#" not in text}


def test_rare_languages_lose_their_junk_and_keep_long_words(spark):
    rows = [(k, usual_text(k), "en", "web") for k in range(300)]
    rows += [(300 + k, symbol_text(k), lang, "web") for k, lang in enumerate(["is", "is", "mt", None])]
    rows += [(400 + k, usual_text(k), "is", "web") for k in range(5)]
    rows += [(500 + k, usual_text(k).replace("word", "langesuperwort"), "fi", "web") for k in range(5)]
    kept = {r["doc_id"] for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {k for k, text, _, _ in rows if "#" not in text}


def test_one_more_document_does_not_switch_the_limits(spark):
    """A source with a tenth of a symbol a word more than its language keeps its documents whatever its size."""
    def judged(count):
        rows = [(k, usual_text(k), "en", "web") for k in range(600)]
        rows += [(1000 + k, " ".join(usual_text(k).split()[:70]) + " #" * 9, "en", "tags") for k in range(count)]
        measured = measure(spark.createDataFrame(rows, SCHEMA)).withColumn("base_failed", F.lit(False))
        return adaptive_limits(measured).where("source = 'tags'").first()["max_symbol_ratio"]

    limits = [judged(count) for count in (190, 199, 200, 210)]
    assert max(limits) - min(limits) < 0.01


def test_unusual_documents_of_a_source_are_dropped(spark):
    usual = [(k, " ".join(f"word{(k * 37 + j) % 900}" for j in range(80)), "en", "web") for k in range(300)]
    odd = [(900, " ".join(f"### {j} $$$ | {j * 7}" for j in range(40)), "en", "web"), (901, None, None, None),
           (902, "too short", "en", "web"), (903, "again and again " * 40, "en", "web")]
    docs = spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")
    got = {r["doc_id"]: r for r in quality_verdicts(docs).collect()}
    assert all(got[k]["kept"] for k in range(300))
    assert not any(got[k]["kept"] for k in (900, 901, 902, 903))
    assert [got[k]["base_failed"] for k in (900, 901, 902, 903)] == [False, True, True, True]
