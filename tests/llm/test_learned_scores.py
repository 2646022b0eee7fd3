import random

from walletlens.llm.languages import fit_languages, identify_languages
from walletlens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

PLAIN = "the river runs past our old mill and people walk there after lunch to see birds".split()


def made_up_labels(rows, seed):
    """Texts made up for the test: one sentence in toxic ones holds a word that clean ones never have."""
    rng, out = random.Random(seed), []
    for k in range(rows):
        sentences = [" ".join(rng.choices(PLAIN, k=8)) for _ in range(6)]
        if k % 4 == 0:
            sentences[rng.randrange(6)] += rng.choice([" grobnik", " flarzig"])
        out.append((k, ". ".join(sentences), int(k % 4 == 0)))
    return out


def test_toxic_documents_and_their_sentence_are_found(spark):
    schema = "doc_id long, text string, toxic int"
    model = fit_toxicity(spark.createDataFrame(made_up_labels(800, 1), schema))
    fresh = {i: (text, toxic) for i, text, toxic in made_up_labels(200, 2)}
    docs = spark.createDataFrame([(i, *row) for i, row in fresh.items()] + [(900, None, None), (901, "", None)], schema)
    scored = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    assert {i: scored[i]["predicted"] for i in fresh} == {i: toxic for i, (_, toxic) in fresh.items()}
    for i, (text, toxic) in fresh.items():
        for spot in scored[i]["sentences"]:
            assert any(w in text[spot["start"] :].split(".")[0] for w in ("grobnik", "flarzig"))
        assert bool(scored[i]["sentences"]) == bool(toxic)
    assert scored[900]["score"] == scored[901]["score"] == 0
    assert sorted(r["doc_id"] for r in drop_toxic(docs, model).collect()) == sorted(
        [i for i, (_, toxic) in fresh.items() if not toxic] + [900, 901])


def test_only_words_that_speak_for_toxicity_reach_the_fit(spark, monkeypatch):
    kind = type(spark.range(0))
    frames, collect = [], kind.toPandas
    monkeypatch.setattr(kind, "toPandas", lambda df: frames.append(collect(df)) or frames[-1])
    long = [(i, f"{text}. " + " ".join(PLAIN * 40), toxic) for i, text, toxic in made_up_labels(400, 3)]
    assert fit_toxicity(spark.createDataFrame(long, "doc_id long, text string, toxic int")).weights.any()
    brought = sum(len(v) for frame in frames for name in frame for v in frame[name] if isinstance(v, (bytes, bytearray)))
    assert 0 < brought < 100 * len(long)


def test_toxicity_without_both_labels_scores_zero(spark):
    docs = spark.createDataFrame([(1, "some words", 0)], "doc_id long, text string, toxic int")
    assert fit_toxicity(docs) is None
    assert score_toxicity(docs, None).first()["score"] == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    words = {
        "en": "the house stands near water and children were playing with their mother".split(),
        "de": "das haus steht am wasser und die kinder spielten mit ihrer mutter schön".split(),
        "el": "το σπίτι είναι κοντά στο νερό και τα παιδιά έπαιζαν".split(),
    }
    rows = [(k, " ".join(rng.choices(words[lang], k=25)), lang) for k, lang in enumerate(list(words) * 60)]
    model = fit_languages(spark.createDataFrame(rows[:120], "doc_id long, text string, lang string"))
    odd = [(900, None, "en"), (901, "", "en"), (902, "12 + 34 !", "en")]
    docs = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[120:]) >= 58
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r["score"] <= 1 for r in got.values())
