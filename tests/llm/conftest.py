import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts with nulls, repeated rows and ids, odd white space, a long text, and a column named like an output."""
    rng = random.Random(5)
    vocabulary = ["stone", "River", "café,", "walks", "über.", "a", "and", "seven", "42", "Ñu", "green\n", "\tand", "x  y"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(80)]
    texts += [None, "", " ", "\n\n", "one", "two words", "ONE", texts[0].upper(), texts[0], texts[0], " ".join(rng.choices(vocabulary, k=30_000))]
    rows = [(i, t, "made up", 0.5) for i, t in enumerate(texts)]
    rows += [(3, texts[3], "made up", 0.5), (7, "same id, other text", None, None), (None, "no id", None, None), (None, texts[1], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxicity string, quality double").repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    """The same columns without rows."""
    return odd_documents.limit(0)
