"""Cleans documents line by line and rejects those that lose too much text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from velora.llm.batches import append, other_fields, slices, strings, texts, words

SYMBOL = re.compile(r"[#*$%&|<>]")
SEPARATOR = re.compile(r"(?:^|\s)[|»›>•·/]+(?=\s|$)")
BOILERPLATE = re.compile(
    r"cookie (?:policy|settings|preferences)|privacy policy|terms of (?:use|service)|enable javascript|lorem ipsum"
    r"|(?:sign|log) in to|subscribe to our|share (?:this|on)|click here|read more|back to top|skip to content", re.IGNORECASE)
SHOUT = re.compile(r"[!?]{2,}")
END = re.compile(r"[.!?:;…。！？\"'”’»)\]]\s*$")
WINDOW = 8
FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def keeps_line(line: str) -> bool:
    """Do the rules for punctuation, navigation and boilerplate keep this line?

    * Short boilerplate phrases (up to 20 words) go, and so do lines where every
      fifth word or more is a separator, as in menus and tables.
    * Lines with a symbol for every third word or more go.
    * Lines where more than a quarter of the words repeat the word before go, and
      so do lines where every third word or more carries a doubled exclamation or question mark.
    * Lines of at most three words without closing punctuation go, as menu entries.
    """
    own = line.split()
    n = len(own)
    if n <= 20 and BOILERPLATE.search(line):
        return False
    if len(SYMBOL.findall(line)) * 3 > n and len(SYMBOL.findall(line)) > 2 or len(SEPARATOR.findall(line)) * 5 > n and n > 4:
        return False
    if n > 4 and sum(a == b for a, b in zip(own, own[1:])) * 4 > n:
        return False
    if len(SHOUT.findall(line)) * 3 > n:
        return False
    return n > 3 or bool(END.search(line))


def repeated_words(codes: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
    """Words of each text in windows of ``WINDOW`` words that the text has twice or more."""
    if len(codes) < WINDOW:
        return np.zeros(n_docs, np.int64)
    names = pd.factorize(docs * (int(codes.max()) + 1) + codes)[0]
    step = 1
    while step < WINDOW:  # names for stretches of 2, 4 and 8 words
        names = pd.factorize(names[:-step] * (int(names.max()) + 1) + names[step:])[0]
        step *= 2
    whole = docs[:len(names)] == docs[WINDOW - 1:]
    starts = np.flatnonzero(whole & (np.bincount(names[whole], minlength=int(names.max()) + 1)[names] > 1))
    change = np.bincount(starts, minlength=len(codes) + 1) - np.bincount(starts + WINDOW, minlength=len(codes) + 1)
    return np.bincount(docs[np.cumsum(change)[:-1] > 0], minlength=n_docs)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def clean_lines(docs: DataFrame, text_column: str = "text", least_words: int = 20, most_repeated: float = 0.3,
                least_left: float = 0.5) -> DataFrame:
    """The rows with clean_text, figures of the whole text, base_failed and kept.

    Figures: n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines that equal an earlier one) and n_repeat_words (words in repeated
    windows of eight). ``base_failed`` marks texts with fewer than ``least_words``
    words or more than ``most_repeated`` of them in repeated windows. ``kept`` is
    false for those, and where less than ``least_left`` of the words remain in
    clean_text. A null text has no words. Existing columns of these names are replaced.
    """
    added = _parse_datatype_string(f"clean_text string, {FIGURES}, base_failed boolean, kept boolean")
    rest = other_fields(docs, *added.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            content = texts(part, text_column)
            codes, vocabulary, counts = words(content)
            owners = np.repeat(np.arange(len(counts)), counts)
            sizes = np.array([(len(w), 0 if w.isalpha() else len(SYMBOL.findall(w))) for w in vocabulary], float).reshape(-1, 2)
            repeated = repeated_words(codes, owners, len(counts))
            lists = strings(content)
            clean = ["\n".join(line for line in x.split("\n") if line.strip() and keeps_line(line)) for x in lists]
            left = np.fromiter((len(x.split()) for x in clean), np.int64, len(clean))
            failed = (counts < least_words) | (repeated > most_repeated * counts + 1e-9)
            yield append(part, clean_text=pa.array(clean, pa.string()), n_words=counts,
                         word_chars=np.bincount(owners, sizes[codes, 0], len(counts)).astype(np.int64),
                         n_symbols=np.bincount(owners, sizes[codes, 1], len(counts)).astype(np.int64),
                         n_dup_lines=np.fromiter(map(repeated_lines, lists), np.int64, len(lists)),
                         n_repeat_words=repeated, base_failed=failed, kept=~failed & (left >= least_left * counts))

    return docs.select(*(f.name for f in rest)).mapInArrow(run, StructType([*rest, *added]))
