"""Words, lines and n-grams of many texts at once, as numpy arrays over Arrow buffers.

A task sees its texts as one byte array with offsets.  Words are found with a
byte table, and every word gets a 64-bit hash from prefix sums of a polynomial
over its bytes, so no Python string is built.  Equal words have equal hashes
in every task, which lets tasks compare text by hash across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text handled at a time; longer single texts are handled whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def byte_table(ranges: list[tuple[int, int]]) -> np.ndarray:
    """True for every byte value inside the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words that end at space, tab, LF, VT, FF or CR.
SPACED = ~byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_table([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - offsets[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``size`` bytes of text, one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 * CHUNK_BYTES) -> Iterator[None]:
    """Spark hands rows to Python in batches of about ``size`` bytes for the jobs that run inside.

    By default a batch may take all texts of a task, once in the JVM and once in Python.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@dataclass
class Hasher:
    """Hashes of byte ranges of one array, from prefix sums."""

    data: np.ndarray

    def __post_init__(self) -> None:
        n = len(self.data) + 1
        up, self._down = _powers(max(CHUNK_BYTES * 2, 1 << n.bit_length()))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[: n - 1], dtype=np.uint64, out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """All words of some texts: hash, byte range, and each text's first word number."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    hasher: Hasher

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


def edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, which also end where a text ends."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    ends[tails] = inside[tails]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(column: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of each text: maximal runs of bytes that ``table`` marks."""
    data, offsets = buffers(column)
    if lower:
        data = _LOWER[data]
    start, end = edges(table[data], offsets)
    hasher = Hasher(data)
    return Words(hasher.ranges(start, end), start, end, np.searchsorted(start, offsets), data, offsets, hasher)


def grams(hashes: np.ndarray, n: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the ``n`` words from each position (or those in ``at``), which must fit."""
    if at is None:
        size = max(0, len(hashes) - n + 1)
        total = np.zeros(size, np.uint64)
        for i in range(n):
            total *= _GRAM_BASE
            total += hashes[i : i + size]
    else:
        total = np.zeros(len(at), np.uint64)
        for i in range(n):
            total *= _GRAM_BASE
            total += hashes[at + i]
    return mix(total + np.uint64(n))


def sequence_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums from which ``sequence_hashes`` makes the hash of any range of words."""
    up, down = _powers(max(CHUNK_BYTES * 2, 1 << (len(hashes) + 1).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * up[: len(hashes)], dtype=np.uint64, out=sums[1:])
    return sums, down


def sequence_hashes(sums: np.ndarray, down: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the words from each ``begin`` to its ``end``."""
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal one comes before it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    often, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    often[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return often, later


def covered(size: int, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Marks every position inside a window of ``n`` from one of the starts."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between successive bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def with_text_results(
    docs: DataFrame, columns: list[str] | None, results: str, make: Callable[[], Callable[[pa.RecordBatch, str], dict]], text: str = "text"
) -> DataFrame:
    """The ``columns`` of the documents (all by default) next to ``results``, computed from whole texts.

    ``results`` lists the new fields as ``name type, ...``.  ``make`` runs once
    per task and returns the function from a batch and the name of its text
    column to arrays by field.  A result replaces a column of the same name.
    """
    fields = [field.split()[0] for field in results.split(", ")]
    taken = {f.lower() for f in fields}
    passed = [c for c in (docs.columns if columns is None else columns) if c.lower() not in taken]
    source = docs.select(*passed, docs[text].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in text_chunks(batches, "__text"):
            found = compute(batch, "__text")
            arrays = [*(batch.column(c) for c in passed), *(pa.array(found[f]) if isinstance(found[f], np.ndarray) else found[f] for f in fields)]
            yield pa.RecordBatch.from_arrays(arrays, [*passed, *fields])

    schema = ", ".join([*(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in passed), results])
    return source.mapInArrow(run, schema)
