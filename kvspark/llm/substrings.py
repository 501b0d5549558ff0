"""Removal of passages that an earlier document holds, found by recompression.

Recompression rewrites the words of all texts in rounds.  The first round
names runs of one repeated word; every round then names pairs of neighbouring
symbols.  Names are hashes of what they stand for, and which pairs are named
depends only on the two symbols, so equal passages get equal symbols in their
inside wherever they stand.  Each symbol knows the words that it depends on.

Every window of words is represented by one high-level symbol whose words lie
inside it.  Only windows whose symbol occurs in several places are verified:
their full hashes are compared across the corpus.

Documents form groups of bounded size.  A group sends each distinct symbol or
window once, however many of its documents hold it, so a passage that a third
of all documents share costs one record per group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.llm import textarrays as ta
from kvspark.workspace import read_table

WINDOW_WORDS = 13
#: Least number of words a representing symbol depends on; shorter ones occur everywhere by chance.
SYMBOL_WORDS = 6
ROUNDS = 3
#: Bytes of text in a group of documents.
GROUP_BYTES = 8 << 20

_MOST = np.uint64(2**64 - 1)
_HASHES = "bucket int, grp int, hashes binary, docs binary"


class Symbols:
    """The symbols of one round over many texts, each with the range of words that determines it."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray) -> None:
        size = np.diff(first)
        self.name, self.doc = hashes, np.repeat(np.arange(len(size)), size)
        self.begin, self.end = np.arange(len(hashes)), np.arange(len(hashes)) + 1
        # What lies past the edge of a text is unknown, so a symbol that depends on it reaches out of the text.
        self.low, self.high = first[:-1] - 1, first[1:] + 1

    def _neighbour(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of the symbol before (-1) or after (1) begin or end, or past the text's edge."""
        begin, end = self.low[self.doc], self.high[self.doc]
        if step < 0:
            inside = self.doc[1:] == self.doc[:-1]
            begin[1:][inside] = self.begin[:-1][inside]
            return begin, self.end
        inside = self.doc[1:] == self.doc[:-1]
        end[:-1][inside] = self.end[1:][inside]
        return self.begin, end

    def _keep(self, first: np.ndarray) -> None:
        self.name, self.doc, self.begin, self.end = (x[first] for x in (self.name, self.doc, self.begin, self.end))

    def name_runs(self) -> None:
        """Name each run of one repeated symbol."""
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.doc[1:] != self.doc[:-1])
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(new)) - 1
        begin, end = self._neighbour(-1)[0][at], self._neighbour(1)[1][last]
        length = (last - at + 1).astype(np.uint64)
        self._keep(at)
        self.name = np.where(length > 1, ta.mix(self.name + length), self.name)
        self.begin, self.end = begin, end

    def name_pairs(self, round_: int) -> None:
        """Name each pair of a left and a right symbol; a bit of its name says which kind a symbol is."""
        right = (ta.mix(self.name + np.uint64(round_)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(self.name), bool)
        pair[:-1] = ~right[:-1] & right[1:] & (self.doc[:-1] == self.doc[1:])
        gone = np.zeros(len(self.name), bool)
        gone[1:] = pair[:-1]
        # A left symbol that stays alone depends on the next one, a right symbol on the one before.
        begin = np.where(right, np.minimum(self.begin, self._neighbour(-1)[0]), self.begin)
        end = np.where(right, self.end, np.maximum(self.end, self._neighbour(1)[1]))
        name, at = self.name.copy(), np.flatnonzero(pair)
        name[at] = ta.mix(self.name[at] * np.uint64(31) + ta.mix(self.name[at + 1]))
        self.name, self.begin, self.end = name, begin, end
        self._keep(~gone)


def window_symbols(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The symbol that represents each window; ``at`` has the windows' first words, ``windows`` their hashes."""
    n = len(hashes)
    chosen = np.full(n, _MOST)
    sums, down = ta.sequence_sums(hashes)
    symbols = Symbols(hashes, first)
    levels = []
    symbols.name_runs()
    for round_ in range(ROUNDS):
        symbols.name_pairs(round_)
        length = symbols.end - symbols.begin
        fits = np.flatnonzero((length >= SYMBOL_WORDS) & (length <= WINDOW_WORDS) & (symbols.begin >= symbols.low[symbols.doc] + 1) & (symbols.end <= symbols.high[symbols.doc] - 1))
        levels.append((symbols.begin[fits], symbols.end[fits]))
    for begin, end in reversed(levels):
        # Of symbols that depend on words from the same place, the shortest is seen by every window that sees one of them.
        order = np.lexsort((end, begin))
        begin, end = begin[order], end[order]
        shortest = np.ones(len(begin), bool)
        shortest[1:] = begin[1:] != begin[:-1]
        begin, end = begin[shortest], end[shortest]
        key, length = np.full(n + WINDOW_WORDS, _MOST), np.zeros(n + WINDOW_WORDS, np.int8)
        key[begin] = ta.sequence_hashes(sums, down, begin, end)
        length[begin] = end - begin
        best = np.full(n, _MOST)
        for shift in range(WINDOW_WORDS - SYMBOL_WORDS + 1):
            near = np.where(length[shift : shift + n] <= WINDOW_WORDS - shift, key[shift : shift + n], _MOST)
            np.minimum(best, near, out=best)
        np.copyto(chosen, best, where=chosen == _MOST)
    chosen = chosen[at]
    return np.where(chosen == _MOST, windows, chosen)


class Group:
    """The words and windows of one group of documents."""

    def __init__(self, table: pa.Table) -> None:
        parts, sizes = [], []
        for batch in ta.text_chunks(table.combine_chunks().to_batches()):
            w = ta.words(batch.column("text"))
            parts.append(w.hashes)
            sizes.append(w.counts)
        self.hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64) if sizes else np.zeros(1, np.int64)
        self.ids = table.column("id").to_numpy()
        size = np.diff(self.first)
        doc = np.repeat(np.arange(len(size)), size)
        room = np.repeat(self.first[1:], size) - np.arange(len(self.hashes))
        self.at = np.flatnonzero(room >= WINDOW_WORDS)
        self.doc = doc[self.at]
        self.windows = ta.grams(self.hashes, WINDOW_WORDS)[self.at]

    def symbols(self) -> np.ndarray:
        return window_symbols(self.hashes, self.first, self.at, self.windows)


def _held(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _least(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the smallest id of each."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], np.minimum.reduceat(ids, first) if len(first) else ids


def _deal(group: int, hashes: np.ndarray, ids: np.ndarray | None, buckets: int) -> pa.Table:
    """One row for each bucket of sorted hashes."""
    bounds = np.array([-(-(b << 64) // buckets) for b in range(1, buckets)], dtype=np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])
    some = np.flatnonzero(np.diff(cuts))
    blobs = lambda x: pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in some], pa.binary())
    docs = blobs(ids) if ids is not None else pa.nulls(len(some), pa.binary())
    return pa.table({"bucket": pa.array(some, pa.int32()), "grp": pa.array(np.full(len(some), group), pa.int32()), "hashes": blobs(hashes), "docs": docs})


def _open(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and the row of each."""
    parts = [np.frombuffer(x, kind) for x in table.column(column).to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _answer_symbols(table: pa.Table) -> pa.Table:
    """To each group its symbols that another group has too."""
    hashes, row = _open(table, "hashes", np.uint64)
    often, _ = ta.repeated(hashes)
    return _answers(table, hashes, None, row, often)


def _answer_windows(table: pa.Table) -> pa.Table:
    """To each group those of its windows that another group has in an earlier document, with that document's id."""
    hashes, row = _open(table, "hashes", np.uint64)
    ids, _ = _open(table, "docs", np.int64)
    known, least = _least(hashes, ids)
    earliest = least[np.searchsorted(known, hashes)] if len(hashes) else ids
    return _answers(table, hashes, earliest, row, earliest < ids)


def _answers(table: pa.Table, hashes: np.ndarray, ids: np.ndarray | None, row: np.ndarray, chosen: np.ndarray) -> pa.Table:
    bounds = np.searchsorted(row[chosen], np.arange(table.num_rows + 1))
    blobs = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
    docs = blobs(ids[chosen]) if ids is not None else pa.nulls(table.num_rows, pa.binary())
    answers = pa.table({"bucket": table.column("bucket"), "grp": table.column("grp"), "hashes": blobs(hashes[chosen]), "docs": docs})
    return answers.filter(pa.array(np.diff(bounds) > 0))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, ``n_words``, ``n_removed`` and ``kept``, its other words joined by single spaces.

    A word goes if a window of 13 words around it also stands in a document
    with a smaller ``key``, an integer.  Windows are those of the given texts,
    not of what is left.  Documents with equal keys don't count against each
    other, and a null key counts as the smallest.  A null or empty text has no
    words, and ``kept`` is then empty.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    parts = min(groups, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    source = docs.select(
        F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(groups)).cast("int").alias("grp"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("id"),
        F.col(key).isNull().alias("nameless"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).repartition(parts, "grp")

    def send_symbols(named: tuple, table: pa.Table) -> pa.Table:
        return _deal(named[0].as_py(), np.unique(Group(table).symbols()), None, groups)

    def send_windows(named: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(table)
        suspect = _held(group.symbols(), np.sort(_open(answers, "hashes", np.uint64)[0]))
        return _deal(named[0].as_py(), *_least(group.windows[suspect], group.ids[group.doc[suspect]]), groups)

    def clean(named: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(table)
        ids = group.ids[group.doc]
        known, least = _least(np.concatenate([group.windows, _open(answers, "hashes", np.uint64)[0]]), np.concatenate([ids, _open(answers, "docs", np.int64)[0]]))
        later = least[np.searchsorted(known, group.windows)] < ids if len(ids) else np.zeros(0, bool)
        gone = ta.covered(len(group.hashes), group.at[later], WINDOW_WORDS)
        kept, at = [], 0
        for batch in ta.text_chunks(table.combine_chunks().to_batches()):
            w = ta.words(batch.column("text"))
            kept.append(_join_words(w, ~gone[at : at + len(w.hashes)]))
            at += len(w.hashes)
        return pa.table({
            "id": table.column("id"),
            "nameless": table.column("nameless"),
            "n_words": np.diff(group.first),
            "n_removed": ta.per_text(gone, group.first),
            "kept": pa.chunked_array(kept, pa.string()),
        })

    by_group = source.groupBy("grp")
    symbols = by_group.applyInArrow(send_symbols, _HASHES).groupBy("bucket").applyInArrow(_answer_symbols, _HASHES)
    windows = by_group.cogroup(symbols.groupBy("grp")).applyInArrow(send_windows, _HASHES).groupBy("bucket").applyInArrow(_answer_windows, _HASHES)
    result = by_group.cogroup(windows.groupBy("grp")).applyInArrow(clean, "id long, nameless boolean, n_words long, n_removed long, kept string")
    return result.select(F.when(~F.col("nameless"), F.col("id")).cast(docs.schema[key].dataType).alias(key), "n_words", "n_removed", "kept")


def _join_words(w: ta.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text joined by single spaces."""
    data = w.data.copy()
    start, end, doc = w.start[keep], w.end[keep], w.doc[keep]
    follows = np.append(doc[1:] == doc[:-1], False) if len(doc) else np.zeros(0, bool)
    data[end[follows]] = 0x20
    copied = ta.covered(len(data), start, end - start + follows)
    offsets = np.concatenate([[0], np.cumsum(copied)])[w.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[copied].tobytes()))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its count of removed words and a digest of the others."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
