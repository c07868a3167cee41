"""Words, n-grams and their hashes as Spark column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words. ALPHANUMERIC keeps digits, a-z and everything beyond
# ASCII inside words; it is meant for text that lower_ascii has lowered.
WHITESPACE = r"[\x20\x09-\x0D]+"
ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    The optimizer may copy a column's definition into a lambda, where it would
    be evaluated again for every array element. A lambda variable is not copied.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other characters alone."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, separators: str = WHITESPACE) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def starts(items: Column, n: int) -> Column:
    """The index from 0 of every run of ``n`` items; none in a shorter array."""
    last = F.size(items) - n
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def run_at(items: Column, start: Column, n: int) -> list[Column]:
    """The ``n`` items from ``start`` on. Unlike ``slice``, this never copies the array."""
    return [F.get(items, start + i) for i in range(n)]


def ngram_hashes(items: Column, n: int) -> Column:
    """A 64-bit hash of every ``n`` consecutive items, in order.

    ``items`` must be a lambda variable or a stored column (see ``let``).
    """
    return F.transform(starts(items, n), lambda i: F.xxhash64(*run_at(items, i, n)))
