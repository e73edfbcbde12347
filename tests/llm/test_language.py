import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velora.llm.language import fit_language, name_languages

# Invented languages that share half of their syllables.
SYLLABLES = {"aa": "ta ri mo len su ka", "bb": "ta ri mo öt nez ülk", "cc": "жи ра мо len су ка"}


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts, two thirds of them in one language, some without a language."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        lang = rng.choice(["aa", "aa", "aa", "aa", "bb", "cc"])
        word = lambda: "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        rows.append((i, " ".join(word() for _ in range(rng.randint(3, 120))).capitalize() + ".", None if i % 50 == 0 else lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


def test_languages_of_unseen_texts(texts):
    held_out = F.col("doc_id") % 4 == 2
    rows = name_languages(texts, fit_language(texts, ~held_out)).where(held_out & F.col("lang").isNotNull()).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 < r.similarity <= 1 for r in rows)
    assert np.mean([r.within_reach for r in rows]) > 0.9


def test_texts_without_letters_and_unknown_languages(spark, texts, odd_documents, no_documents):
    model = fit_language(texts, texts_per_language=50, clusters=2)
    rows = spark.createDataFrame([(None,), ("",), ("12 — 7!",), ("qwxy zzqw yxxq wwqz",), ("TARI MOLEN",)], "text string").withColumn("LANG_PRED", F.lit(1))
    none, empty, digits, other, upper = name_languages(rows, model).collect()
    assert {(r.lang_pred, r.similarity, r.within_reach) for r in (none, empty, digits)} == {("und", 0.0, False)}
    assert other.lang_pred in SYLLABLES and not other.within_reach
    assert upper.lang_pred == "aa"
    assert name_languages(odd_documents, model).count() == odd_documents.count()
    assert name_languages(no_documents, model).count() == 0


def test_nothing_learned_names_no_language(texts, no_documents):
    model = fit_language(texts.limit(0))
    assert [r.lang_pred for r in name_languages(texts, model).select("lang_pred").distinct().collect()] == ["und"]
