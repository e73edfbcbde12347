import random

from velora.llm.word_runs import find_runs


def expected_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs, found by trying every period at every place."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if length >= max(24, 3 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_those_of_all_periods(spark):
    # Made-up texts of circles of words, some with a circle inside the circle.
    rng = random.Random(4)
    texts = ["a b " * 12, "a b " * 11 + "a", "x " * 23, "x " * 24]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 5)):
            circle = [str(rng.randint(0, rng.choice([1, 3, 40]))) for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 31, 33, 40]))]
            circle = circle * rng.randint(1, 2) + [str(rng.randint(0, 3))] * rng.randint(0, 1)
            words += (circle * 5)[:int(len(circle) * rng.uniform(0.5, 5))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts.append(" ".join(f"w{i % 900}" for i in range(40_000)))
    rows = find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert len(rows) == len(texts)
    found = 0
    for row in rows:
        words = row.text.split()
        expected = expected_runs(words) if len(words) < 5000 else [(0, 40_000, 900)]
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed_text == collapse(words, expected)
        found += len(expected)
    assert found > 300


def test_odd_texts_and_columns(spark, odd_documents, no_documents):
    rows = find_runs(odd_documents.withColumnRenamed("toxicity", "Runs")).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.runs == [] and r.collapsed_text == "" for r in rows if not (r.text or "").strip())
    assert find_runs(no_documents).count() == 0
    # A no-break space is part of a word.
    (row,) = find_runs(spark.createDataFrame([("a b  c\x0b",)], "text string")).collect()
    assert row.collapsed_text == "a b c"
