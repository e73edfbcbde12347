"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int) -> Column:
    """Round like NumPy: scale, round half to even on the double, scale back.

    ``bround`` rounds the decimal text of the double and disagrees with this
    on values such as 1.015.
    """
    scale = float(10 ** digits)
    return F.rint(as_col(c) * scale) / scale


def round_half_up(c, digits: int) -> Column:
    return F.round(as_col(c), digits)


def round_significant(c, digits: int) -> Column:
    """Round to a number of significant digits; zero and null pass through."""
    c = as_col(c)
    magnitude = F.floor(F.log10(F.abs(c)))
    scale = F.pow(F.lit(10.0), F.lit(digits - 1) - magnitude)
    return F.when((c == 0) | c.isNull(), c).otherwise(F.rint(c * scale) / scale)


def count_edges_below(value, edges, n_edges: int, strict: bool = False) -> Column:
    """How many of ``n_edges`` edges in an array column lie below ``value``
    (``< value`` when ``strict``, else ``<= value``); NULL for a NULL value.

    A sum of comparisons rather than ``size(filter(...))``: lambda functions
    are interpreted row by row, plain comparisons are code-generated.
    """
    v, e = as_col(value), as_col(edges)
    hits = [F.when((F.element_at(e, i + 1) < v) if strict else (F.element_at(e, i + 1) <= v), 1).otherwise(0)
            for i in range(n_edges)]
    total = F.lit(0)
    for h in hits:
        total = total + h
    return F.when(v.isNotNull(), total)


def bucket_of(value, edges, strict: bool = False) -> Column:
    """How many of the sorted literal ``edges`` lie below ``value`` (``< value``
    when ``strict``, else ``<= value``), as a balanced tree of comparisons:
    ``log2(len(edges))`` comparisons per row, all code-generated."""
    v = as_col(value)

    def below(e):
        return F.lit(e) < v if strict else F.lit(e) <= v

    def tree(lo: int, hi: int) -> Column:
        # edges[lo:hi] undecided; every edge before lo is below the value
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(below(edges[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return F.when(v.isNotNull(), tree(0, len(edges)))
