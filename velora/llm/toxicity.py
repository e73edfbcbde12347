"""Toxic spans in documents, tagged by a linear-chain conditional random field.

Documents are labelled as a whole, so the words to blame are found first: terms
(words and word beginnings) that occur hardly anywhere but in toxic documents, and too
often for chance. They label the tokens on which the field is fitted. Its features are the
word and its beginnings, which carry over to unseen endings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from velora.llm.batches import append, other_fields, slices, texts, words
from velora.llm.labelled import labelled_sample
from velora.llm.simhash import MAX_BITS, fingerprint, fingerprints, spanning_links
from velora.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = re.compile(r"^\W+|\W+$")
PREFIXES = (4, 5, 6)
LEAST_TEXTS = 3
# A word that clean texts have too is blamed only from this many toxic texts and this toxic share on.
QUOTED_TEXTS, QUOTED_SHARE = 40, 0.9
WINDOW = 17
SPANS = "array<struct<start:int,end:int,score:double>>"


def core(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    word = word.lower()
    return word if word.isalpha() else EDGES.sub("", word)


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of terms for the toxic state, and the log weights of steps between the states clean and toxic."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray

    def emission(self, word: str) -> float:
        """Log weight of the toxic state against the clean one for a word."""
        own = core(word)
        return self.bias + sum(self.weights.get(t, 0.0) for t in terms(own)) if own else self.bias

    def marginals(self, emissions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability that each token is toxic, for texts of the given numbers of tokens one after another."""
        _, ahead, behind = passes(emissions, counts, self.steps)
        odds = ahead * behind
        return odds / (1 + odds)


def passes(emissions: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once, carrying odds of toxic against clean.

    Returns for each token its own odds, and those after the forward and the backward pass.
    """
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")  # sequences longer than k
    (cc, ct), (tc, tt) = np.exp(steps)
    weight = np.exp(np.clip(emissions, -30, 30))
    ahead, behind = np.empty(len(emissions)), np.ones(len(emissions))
    odds = np.ones(len(sizes))
    for k in range(longest):
        at = starts[:active[k]] + k
        odds = weight[at] if k == 0 else weight[at] * (ct + tt * odds[:active[k]]) / (cc + tc * odds[:active[k]])
        ahead[at] = odds
    for k in range(longest - 2, -1, -1):
        at = starts[:active[k + 1]] + k
        after = weight[at + 1] * behind[at + 1]
        behind[at] = (tc + tt * after) / (cc + ct * after)
    return weight, ahead, behind


def toxic_marginals(emissions: np.ndarray, counts: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state for each token, and the expected number of each kind of step."""
    weight, ahead, behind = passes(emissions, counts, steps)
    (cc, ct), (tc, tt) = np.exp(steps)
    odds = ahead * behind
    inner = np.ones(len(emissions), bool)
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    now = np.flatnonzero(inner)
    before, after = ahead[now - 1], weight[now] * behind[now]
    joint = np.stack([np.full(len(now), cc), ct * after, tc * before, tt * before * after])
    return odds / (1 + odds), (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)


def blamed_terms(sample: DataFrame) -> set[str]:
    """Terms that occur hardly anywhere but in toxic texts, and in more of them than chance explains. Near copies count once."""
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = list({t for w in {core(w) for w in WORD.findall(text)} if w for t in terms(w)})
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([label] * len(own), pa.int32())], names=["term", "label"])

    toxic, size = sample.agg(F.sum("label"), F.count("*")).first()
    if not toxic or toxic == size:
        return set()
    found = sample.select("text", "label").mapInArrow(occurrences, "term string, label int").groupBy("term") \
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    # By chance, a term of n texts is in toxic ones only with the toxic share to the power n. One row for each n.
    terms_of = {row.texts: row["count"] for row in found.groupBy("texts").count().collect()}
    sure = max((n for n, count in terms_of.items() if count * (toxic / size) ** n >= 0.01), default=0)
    least = max(sure + 1, LEAST_TEXTS)
    # A frequent word may also be quoted, or its text wrongly labelled, now and then.
    share = F.col("toxic") / F.col("texts")
    quoted = ~F.col("term").endswith("*") & (F.col("toxic") >= max(QUOTED_TEXTS, least)) & (share >= QUOTED_SHARE)
    rows = found.where((F.col("toxic") >= least) & ((share >= 0.98) | quoted)).select("term", (share >= 0.98).alias("only")).collect()
    return in_separate_texts(sample.where("label = 1").select("text"), {row.term: least if row.only else max(QUOTED_TEXTS, least) for row in rows})


def in_separate_texts(sample: DataFrame, wanted: dict[str, int]) -> set[str]:
    """Those of the terms that are in at least the given number of texts of a bounded sample, where near copies count as one text."""
    rows = fingerprints(sample.withColumn("doc_id", F.lit(0))).select("fingerprint").distinct().collect()
    prints = np.array([row.fingerprint for row in rows], np.int64).view(np.uint64)
    group = {x: x for x in prints.tolist()}
    for a, b in spanning_links(prints, MAX_BITS):  # a has its group before it links to b
        group[b] = group[a]

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in texts(batch, "text"):
                own = list(wanted.keys() & {t for w in {core(w) for w in WORD.findall(text.as_py())} if w for t in terms(w)})
                if own:
                    copies = str(group[fingerprint(text.as_buffer().to_pybytes(), 3) % 2 ** 64])
                    yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([copies] * len(own), pa.string())], names=["term", "copies"])

    found = sample.mapInArrow(occurrences, "term string, copies string").distinct().groupBy("term").count()
    return {row.term for row in found.collect() if row["count"] >= wanted[row.term]}


def training_windows(sample: DataFrame, blamed: set[str]) -> tuple[list[list[str]], np.ndarray]:
    """Stretches of words from the sample with a tag for each word: around blamed words, around similar ones, and elsewhere."""
    near = {t[:PREFIXES[0]] for t in blamed}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(0).to_pylist()):
                own = [core(w) for w in WORD.findall(text)]
                if not own:
                    continue
                close = [k for k, w in enumerate(own) if w[:PREFIXES[0]] in near]
                places = {i * 7919 % len(own), *close[:2], *close[-1:]}
                for k in places:
                    start = max(0, min(k - i % WINDOW, len(own) - WINDOW))
                    part = own[start:start + WINDOW]
                    tags = [int(not blamed.isdisjoint(terms(w))) for w in part]
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([tags], pa.list_(pa.int32()))], names=["words", "tags"])

    rows = sample.select("text").mapInArrow(cut, "words array<string>, tags array<int>").toPandas()
    return [list(w) for w in rows["words"]], np.concatenate([np.zeros(0), *rows["tags"]])


def fit_field(windows: list[list[str]], tags: np.ndarray, rounds: int = 100, decay: float = 1e-4) -> ToxicityModel:
    """Fit the field by gradient steps on its regularised log likelihood."""
    counts = np.fromiter(map(len, windows), np.int64, len(windows))
    numbers: dict[str, int] = {}
    pairs = [(k, numbers.setdefault(t, len(numbers))) for k, w in enumerate(w for own in windows for w in own) if w for t in terms(w)]
    if not pairs or not tags.any():
        return ToxicityModel({}, -12.0, np.zeros((2, 2)))
    token, term = np.array(pairs).T
    # weights of the terms, then the bias, then the four steps
    values = np.zeros(len(numbers) + 5)
    values[len(numbers)] = -2
    first, second = np.zeros_like(values), np.zeros_like(values)
    inner = np.ones(len(tags), bool)
    inner[np.cumsum(counts) - counts] = False
    now = np.flatnonzero(inner)
    seen = np.bincount((2 * tags[now - 1] + tags[now]).astype(int), minlength=4)
    for k in range(1, rounds + 1):
        emissions = values[len(numbers)] + np.bincount(token, values[term], len(tags))
        chance, steps = toxic_marginals(emissions, counts, values[-4:].reshape(2, 2))
        off = chance - tags
        slope = np.concatenate([np.bincount(term, off[token], len(numbers)), [off.sum()], steps.ravel() - seen]) / len(windows) + decay * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values -= 0.15 * (first / (1 - 0.9 ** k)) / (np.sqrt(second / (1 - 0.99 ** k)) + 1e-8)
    weights = {t: float(values[i]) for t, i in numbers.items() if abs(values[i]) > 0.3}
    return ToxicityModel(weights, float(values[len(numbers)]), values[-4:].reshape(2, 2))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows_per_class: int = 4000) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` toxic and as many other documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; ``usable`` is a
    condition on the rows of ``labels``.
    """
    folder = run_dir(docs.sparkSession, "toxicity-sample")
    labelled_sample(docs, labels, "toxic", rows_per_class, usable).groupBy("text").agg(F.max("label").alias("label")) \
        .write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)
    return fit_field(*training_windows(sample, blamed_terms(sample)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows with toxicity (the largest marginal of a word, 0 for an empty text) and toxic_spans.

    Spans give code-point offsets and the marginal of each word that is more
    likely toxic than not. Existing columns of these names are replaced.
    """
    kept = other_fields(docs, "toxicity", "toxic_spans")
    schema = StructType([*kept, *_parse_datatype_string(f"toxicity double, toxic_spans {SPANS}")])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            content = texts(part, text_column)
            codes, vocabulary, counts = words(content)
            chance = model.marginals(np.fromiter(map(model.emission, vocabulary), float, len(vocabulary))[codes], counts)
            starts = np.cumsum(counts) - counts
            score = np.zeros(part.num_rows)
            filled = counts > 0
            if filled.any():
                score[filled] = np.maximum.reduceat(chance, starts[filled])
            spans = [[] for _ in range(part.num_rows)]
            for i in np.flatnonzero(score >= 0.5):
                own = chance[starts[i]:starts[i] + counts[i]]
                spans[i] = [{"start": m.start(), "end": m.end(), "score": float(p)} for m, p in zip(WORD.finditer(content[int(i)].as_py()), own) if p >= 0.5]
            yield append(part, toxicity=score, toxic_spans=pa.array(spans, kind))

    return docs.select(*(f.name for f in kept)).mapInArrow(run, schema)
