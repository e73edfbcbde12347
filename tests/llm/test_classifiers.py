import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from velora.llm.quality import fit_quality, score_quality
from velora.llm.toxicity import ToxicityModel, blamed_terms, fit_toxicity, score_toxicity, toxic_marginals

# Invented insults: three words, and one stem with many endings.
INSULTS = ["grobble", "snarf", "plonk"]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents with labels; poor ones repeat words or are full of symbols."""
    rng = random.Random(8)
    syllables = ["ta", "ri", "mo", "len", "su", "ka", "vi", "do"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(900):
        own = [word() for _ in range(rng.randint(5, 80))]
        toxic, quality = int(i % 5 == 0), int(i % 4 != 0)
        if not quality:
            own = [w + "###" for w in own] if i % 8 else [w for w in own for _ in range(9)]
        if toxic:
            for _ in range(2):
                own.insert(rng.randint(0, len(own)), rng.choice([*INSULTS, "zwerk" + word()]))
        docs.append((i, " ".join(own) + "."))
        labels.append((i, quality, toxic))
    labels += [(1, None, None), (None, 1, 0), (5000, 1, 1)]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_marginals_equal_sums_over_all_taggings():
    rng = np.random.default_rng(1)
    steps, counts = rng.normal(size=(2, 2)), np.array([4, 0, 1, 6])
    emissions = rng.normal(size=counts.sum())
    found, moves = toxic_marginals(emissions, counts, steps)
    expected, all_moves = [], np.zeros((2, 2))
    for own in np.split(emissions, np.cumsum(counts)[:-1]):
        total, toxic, seen = 0.0, np.zeros(len(own)), np.zeros((2, 2))
        for tags in product([0, 1], repeat=len(own)):
            weight = np.exp(sum(e for e, t in zip(own, tags) if t) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                seen[a, b] += weight
        expected += (toxic / total).tolist()
        all_moves += seen / total
    np.testing.assert_allclose(found, expected)
    np.testing.assert_allclose(moves, all_moves)


def test_toxic_words_are_found_in_unseen_documents(labelled, odd_documents, no_documents):
    docs, labels = labelled
    held_out = F.col("doc_id") % 3 == 1
    model = fit_toxicity(docs, labels, ~held_out)
    rows = score_toxicity(docs, model).join(labels, "doc_id").where(held_out).collect()
    right = [(r.toxicity >= 0.7) == bool(r.toxic) for r in rows]
    assert np.mean(right) > 0.97
    text = "Tari mo snarf, len zwerkqux."
    (row,) = score_toxicity(docs.limit(1).withColumn("text", F.lit(text)), model).collect()
    assert [text[s.start:s.end] for s in row.toxic_spans] == ["snarf,", "zwerkqux."]
    odd = score_toxicity(odd_documents, model)
    assert odd.count() == odd_documents.count()
    assert odd.where("toxicity < 0 or toxicity > 1 or toxicity is null").count() == 0
    assert score_toxicity(no_documents, model).count() == 0


def test_rare_insults_are_blamed_and_words_of_near_copies_are_not(spark):
    # Made-up texts: an insult in 25 of 3,000 toxic texts, and 40 toxic near copies of one long text.
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choices(["river", "stone", "walks", "green", "seven", "and", "under"], k=n))
    long = " ".join(f"{text(1)} harbourmaster{i}" for i in range(400))
    rows = [(f"{text(12)} {'grobble' if i < 25 else 'snarf'} {text(3)}", 1) for i in range(2960)] + [(f"{long} {text(1)} {i}", 1) for i in range(40)]
    rows += [(text(16), 0) for _ in range(3000)]
    blamed = blamed_terms(spark.createDataFrame(rows, "text string, label int"))
    assert {"grobble", "snarf"} <= blamed
    assert not any(t.startswith("harb") for t in blamed)


def test_an_insult_is_blamed_although_clean_texts_have_it_too(spark):
    # Made-up texts: the insult is in 40 toxic texts and 2 clean ones, "harbour" in as many of both.
    rng = random.Random(10)
    text = lambda n: " ".join(rng.choices(["river", "stone", "walks", "green", "seven", "and", "under"], k=n))
    rows = [(f"{text(12)} {'grobble' if i < 40 else 'snarf'} {text(3)}", 1) for i in range(800)]
    rows += [(f"{text(14)} {'grobble' if i < 2 else ''}", 0) for i in range(800)] + [(f"{text(9)} harbour {text(i % 7)}", i % 2) for i in range(80)]
    blamed = blamed_terms(spark.createDataFrame(rows, "text string, label int"))
    assert {"grobble", "snarf"} <= blamed and "harbour" not in blamed


def test_without_toxic_labels_nothing_is_toxic(labelled, no_documents):
    docs, labels = labelled
    for own in (labels.limit(0), labels.where("toxic = 0")):
        assert score_toxicity(docs, fit_toxicity(docs, own)).where("toxicity >= 0.5").count() == 0
    assert isinstance(fit_toxicity(no_documents, labels), ToxicityModel)


def test_quality_of_unseen_documents(labelled, odd_documents, no_documents):
    docs, labels = labelled
    held_out = F.col("doc_id") % 3 == 1
    model = fit_quality(docs, labels, ~held_out)
    rows = score_quality(docs, model).drop("quality_label").join(labels.withColumnRenamed("quality", "label"), "doc_id").where(held_out).collect()
    assert np.mean([(r.quality >= 0.3) == bool(r.label) for r in rows]) > 0.97
    odd = score_quality(odd_documents, model)
    assert odd.count() == odd_documents.count()
    assert odd.where("quality < 0 or quality > 1 or quality is null").count() == 0
    assert score_quality(no_documents, model).count() == 0
    undecided = score_quality(docs, fit_quality(docs, labels.limit(0))).select("quality").distinct().collect()
    assert [r.quality for r in undecided] == [0.5]
