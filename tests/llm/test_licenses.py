import re

from walletlens.llm.licenses import NOTICES, document_licenses, license_notices

PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}


def plain_places(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(k, label) for label, phrase in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_and_notices_of_odd_texts(spark):
    mit = next(n.text for n in NOTICES if n.text.startswith("permission is hereby granted"))
    texts = [None, "", "CC-BY", "cc", "by", "cc by cc by", "occ by", "cc byé", "GNU General\nPublic  License!", "general public",
             "All Rights Reserved. all rights are reserved", "public license general public license", "K cc by cc/by",
             "x " * 300_000 + "all rights reserved", f"/* {mit.upper()} */", mit.replace("charge", "cost"),
             mit.replace("obtaining", "getting"), "Licensed under the Apache License, Version 2.0.", "the apache tribe", "cc by"]
    rows = [(k if k else None, text, "x") for k, text in enumerate(texts)]
    got = {r["doc_id"] or 0: r for r in license_notices(
        spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)).collect()}
    for k, text in enumerate(texts):
        n_words, n_places, first, last, labels = plain_places(text)
        places = got[k]["phrase_places"]
        assert (got[k]["n_words"], len(places), min(places, default=None), max(places, default=None),
                ",".join(got[k]["phrase_labels"])) == (n_words, n_places, first, last, labels), text
        assert set(got[k]["phrase_labels"]) <= set(got[k]["labels"]) and 0 <= got[k]["score"] <= 1
    assert [got[k]["labels"] for k in (14, 15, 16, 17, 18)] == [["mit"], [], ["mit"], ["apache-2.0"], []]


def test_no_documents(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_notice_finds_itself(spark):
    rows = [(k, f"Some words first. {n.text.title()}, and more.") for k, n in enumerate(NOTICES)]
    got = {r["doc_id"]: r for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(n.label in got[k]["labels"] and got[k]["score"] > 0.99 for k, n in enumerate(NOTICES))


def test_licenses_of_the_documents(spark, medium):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    got = document_licenses(spark, medium).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in got} == {
        k: plain_places(t) for k, t in texts.items()}
    assert len(got) == len(texts)
