"""Learned operators: held-out accuracy on made-up documents, and odd inputs."""

from __future__ import annotations

import random

import pytest

from basketpairs.llm import langid, mixing, pii, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in two invented languages; toxic ones hold one of three made-up insults."""
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "ta", "ro"], "bb": ["sch", "ung", "eit", "zu", "ver"]}
    out = []
    for i in range(600):
        lang, toxic = ("aa", "bb")[i % 2], int(i % 5 == 0)
        w = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(60)]
        if toxic:
            w[rng.randrange(60)] = rng.choice(["grukk", "blarf", "znort"])
        out.append((i, " ".join(w), lang, toxic))
    return spark.createDataFrame(out, "doc_id long, text string, lang string, toxic int")


def test_language_of_held_out_texts(labelled):
    profiles = langid.language_profiles(labelled.where("doc_id < 400"))
    found = langid.identify_language(labelled.where("doc_id >= 400"), profiles).join(labelled, "doc_id")
    assert found.where("lang_pred = lang AND score BETWEEN 0 AND 1").count() == 200


def test_texts_without_letters_have_no_language(docs, rows, no_docs):
    profiles = langid.language_profiles(docs)
    got = {r["doc_id"]: r for r in langid.identify_language(docs, profiles).collect()}
    for doc_id, text, *_ in rows:
        assert (got[doc_id]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    assert {r["lang_pred"] for r in langid.identify_language(docs, langid.language_profiles(no_docs)).collect()} == {"und"}


def test_letters_beyond_the_first_plane_have_a_language(spark):
    """Made-up words in Adlam letters and rare Chinese characters, beside Latin ones."""
    rows = [(1, "\U0001e922\U0001e923\U0001e924 \U0001e925\U0001e922", "ff"), (2, "\U00020000\U00020021\U00020042", "zh"), (3, "some words", "en"), (4, "\U0001f600 12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = langid.identify_language(docs, langid.language_profiles(docs))
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "ff", 2: "zh", 3: "en", 4: "und"}


def test_toxic_held_out_texts(labelled):
    train, rest = labelled.where("doc_id % 3 > 0"), labelled.where("doc_id % 3 = 0")
    scored = toxicity.toxicity_scores(labelled, train.select("doc_id", "toxic"), train).join(rest, "doc_id")
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() >= 0.95 * rest.count()


def test_every_language_gets_its_threshold_from_all_labels(labelled, monkeypatch):
    """The network's sample is too small to hold enough toxic texts of either language."""
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 100)
    found, set_thresholds = [], toxicity.thresholds
    monkeypatch.setattr(toxicity, "thresholds", lambda *a: found.append((a[0].count(), set_thresholds(*a))) or found[-1][1])
    toxicity.toxicity_scores(labelled, labelled, labelled)
    [(used, (_, limits))] = found
    assert used == 500 and set(limits) == {"aa", "bb"}


def test_few_toxic_texts_move_a_threshold_little(spark):
    """Made-up scores: toxic texts of both languages lie above 4, in one language there are 200 of them, in the other two."""
    rows = [(g, x + k / 1000, t) for g, n in (("many", 200), ("few", 2)) for k in range(n) for x, t in ((4.0, 1), (2.0, 0))]
    rows += [("other", k / 100, int(k > 50)) for k in range(100) for _ in range(20)]
    common, limits = toxicity.thresholds(spark.createDataFrame(rows, "lang string, logit double, toxic int"))
    assert abs(limits["few"] - common) < 0.3 < abs(limits["many"] - common)


def test_toxicity_of_odd_texts(docs, rows, labelled, no_docs):
    labels = labelled.select("doc_id", "toxic")
    both = labelled.select("doc_id", "text").unionByName(docs.selectExpr("doc_id + 1000 AS doc_id", "text"))
    got = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(both, labels, labelled).collect()}
    assert len(got) == 600 + len(rows) and all(0 <= x <= 1 for x in got.values())
    assert toxicity.toxicity_scores(no_docs, labels, labelled).count() == 0


def test_toxicity_without_labels(docs, no_docs):
    from pyspark.sql import functions as F

    scores = toxicity.toxicity_scores(docs, no_docs.withColumn("toxic", F.lit(1)), no_docs)
    assert {r["score"] for r in scores.collect()} == {0.0}


# Made up for the test: no address or number here is real.
PERSONAL = [
    ("mail a.b+c@x-y.example.org, or c@d", [("email", 5, 26)]),
    ("a@b.c@d.e", [("email", 0, 5)]),
    ("at 10.0.0.255 not 10.0.0.256 nor 1.2.3", [("ip", 3, 13)]),
    ("card 4111 1111-1111 1111 and 4111111111111112", [("card", 5, 24)]),
    ("+1 (202) 555-0143.", [("phone", 0, 17)]),
    ("+1 23", []),
    ("", []),
    ("9" * 50_000 + "." + "a" * 50_000, []),
]


@pytest.mark.parametrize("text, spans", PERSONAL)
def test_pattern_spans(text, spans):
    assert [(pii.KINDS[k], a, b) for k, a, b in pii.pattern_spans(text)] == spans


def test_field_adds_what_the_patterns_miss():
    text = "please call (303) 555-0119 after lunch on day 12 or read the 40 pages"
    [(base, added)] = pii.find_spans([text], pii.train_field())
    assert base == [] and [text[a:b] for _, a, b in added] == ["(303) 555-0119"] or [text[a:b] for _, a, b in added] == ["303) 555-0119"]
    assert pii.masked(text, added).startswith("please call ")


def test_personal_data_of_odd_texts(docs, rows):
    assert pii.personal_data(docs).count() == len(rows)
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert all(masked[i] == t for i, t, *_ in rows)


def test_mixing_meets_the_targets(spark, labelled):
    docs = labelled.withColumnRenamed("lang", "source")
    targets = {"aa": 0.7, "bb": 0.3}
    got = mixing.mix_sources(docs, targets).collect()
    total = sum(r["tokens"] for r in got)
    for k, share in enumerate(targets.values()):
        assert sum(r["rate"] * r["tokens"] * r["membership"][k] for r in got) / total == pytest.approx(share, abs=1e-3)
    assert min(r["rate"] for r in got) >= 0


def test_rare_source_beside_a_hot_one_meets_its_target(spark, monkeypatch):
    """Made-up texts that don't tell sources apart; the sample is far smaller than the table."""
    monkeypatch.setattr(mixing, "TRAINING_DOCUMENTS", 100)
    rng = random.Random(8)
    sources = ["rare"] * 4 + ["hot"] * 1500 + [f"s{k % 6}" for k in range(2496)]
    texts = [(i, " ".join(rng.choices("abcdefghij", k=50)), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    target = mixing.tempered_targets(docs)["rare"]
    got = mixing.mix_sources(docs).where("source = 'rare'").collect()
    assert sum(r["rate"] * r["tokens"] for r in got) / (50 * len(sources)) == pytest.approx(target, rel=0.2)


def test_missed_targets_are_reported(spark):
    members = spark.createDataFrame([(10.0, [1.0, 0.0])], "tokens double, membership array<double>")
    with pytest.warns(UserWarning, match="target weights"):
        mixing.fit_rates(members, [0.5, 0.5])


def test_mixing_odd_and_empty_tables(docs, rows, no_docs):
    assert mixing.mix_sources(docs).count() == len(rows)
    assert mixing.mix_sources(no_docs).count() == 0
