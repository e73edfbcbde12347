"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period q with at least 24 words and three periods has more than K words
that equal the word q places on, where K is 16 or the power of two with
K/2 < q <= K. So two K-grams of the run start q words apart. They are also
neighbours among the occurrences of that K-gram: a nearer one would give a K-gram,
as long as the period or longer, and with it the whole run, a smaller period.
Hence it is enough to pair each occurrence with the next one, for each K in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string

from velora.llm.batches import append, other_fields, slices, texts, words

LEAST_WORDS, LEAST_PERIODS, SEED_WORDS = 24, 3, 16


def seeds(codes: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each K, the places of K-grams whose next occurrence in the same text lies K/2 to K words on, and that lag.

    Only places where both halves of a K-gram recur in their text are looked at again for the next K.
    """
    names = docs * (int(codes.max(initial=0)) + 1) + codes
    at, width = np.arange(len(codes)), 1
    by_place = np.full(len(codes), -1)
    while True:
        names = pd.factorize(names)[0]
        recurs = np.bincount(names)[names] > 1 if len(names) else np.zeros(0, bool)
        by_place[:] = -1
        at, names = at[recurs], names[recurs]
        if not len(at):
            return
        if width >= SEED_WORDS:
            order = np.argsort(names, kind="stable")
            place, lag = at[order][:-1], np.diff(at[order])
            near = (np.diff(names[order]) == 0) & (lag <= width) & ((lag > width // 2) | (width == SEED_WORDS))
            yield width, place[near], lag[near]
        # A gram that reaches into the next text occurs only once, as names differ by text, and is dropped there.
        by_place[at] = names
        whole = at + width < len(codes)
        at, names = at[whole], names[whole]
        both = by_place[at + width] >= 0
        at = at[both]
        names = names[both] * len(codes) + by_place[at + width]
        width *= 2


def find_periods(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Rows of start, length and period for all runs in texts that lie one after another, by start, then period."""
    runs = [np.zeros((0, 3), np.int64)]
    for width, place, lag in seeds(codes, docs):
        order = np.lexsort([place, lag])
        place, lag = place[order], lag[order]
        # A seed right behind another one of its lag lies in what that one covers; the others each begin a stretch.
        first = np.ones(len(place), bool)
        first[1:] = (np.diff(lag) != 0) | (np.diff(place) != 1)
        last = np.append(first[1:], True)[:len(place)]
        start, period = place[first], lag[first]
        length = place[last] - start + width + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        runs.append(np.stack([start, length, period], axis=1)[long])
    found = np.concatenate(runs)
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def find_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with runs and collapsed_text.

    ``runs`` lists every stretch of at least 24 words and three periods in which
    words one period apart are equal, as start (a word number from 0), length and
    the smallest period; no stretch can be made longer. ``collapsed_text`` has the
    words that lie in no run behind its first period, joined by one space. Null
    and empty texts have no runs and the empty text. Existing columns of these names are replaced.
    """
    rest = other_fields(docs, "runs", "collapsed_text")
    added = _parse_datatype_string("runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            content = texts(part, text_column)
            codes, _, counts = words(content)
            owners, starts = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            found = find_periods(codes, owners)
            covered = np.zeros(len(codes) + 1, np.int64)
            np.add.at(covered, found[:, 0] + found[:, 2], 1)
            np.add.at(covered, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(covered)[:-1] == 0
            runs = [[] for _ in counts]
            for owner, (start, length, period) in zip(owners[found[:, 0]].tolist(), found.tolist()):
                runs[owner].append({"start": start - int(starts[owner]), "length": length, "period": period})
            collapsed = []
            for i, text in enumerate(content):
                own = text.as_buffer().to_pybytes().split()  # bytes split at ASCII white space only
                if runs[i]:
                    own = [own[k] for k in np.flatnonzero(kept[starts[i]:starts[i] + counts[i]]).tolist()]
                collapsed.append(b" ".join(own))
            yield append(part, runs=pa.array(runs, kind), collapsed_text=pa.array(collapsed, pa.binary()).cast(pa.string()))

    return docs.select(*(f.name for f in rest)).mapInArrow(run, StructType([*rest, *added]))
