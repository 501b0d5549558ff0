"""Benchmark decontamination: which words of a document lie inside passages of benchmark items.

A passage is a window of consecutive item words.  Each window is a set of
word shingles, and a document that holds the window holds all of them, so it
is enough to look for the window's rarest shingle in the corpus.  Where that
shingle occurs, its place in the window says where the window would start.
The window must fit into the text there, and then all its words are compared.

Only the benchmark is broadcast, in blocks of bounded size; every block meets
all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.llm import textarrays as ta
from kvspark.workspace import read_table, stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: A document is contaminated if at least one word in so many is hit.
WORDS_PER_HIT = 20
#: Bytes of benchmark text that are broadcast at a time.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 22


def _shingle_size(length: int) -> int:
    return min(SHINGLE_WORDS, length)


class WindowIndex:
    """The distinct windows of a block of items, with their shingles."""

    def __init__(self, ids: list[str], texts: list[str | None]) -> None:
        self.ids = np.array(ids, dtype=object)
        found = ta.words(pa.array(texts, pa.large_string()), ta.ALPHANUMERIC, lower=True)
        words, items, lengths = [], [], []
        for item, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
            size = min(WINDOW_WORDS, b - a)
            for at in range(a, b - size + 1 if size else a):
                words.append(np.pad(found.hashes[at : at + size], (0, WINDOW_WORDS - size)))
                items.append(item)
                lengths.append(size)
        rows = np.column_stack([np.array(lengths, np.uint64), np.array(words, np.uint64).reshape(-1, WINDOW_WORDS)])
        rows, number = np.unique(rows, axis=0, return_inverse=True)
        self.length, self.words = rows[:, 0].astype(np.int64), rows[:, 1:]
        order = np.argsort(number.ravel(), kind="stable")
        self.items = np.array(items, np.int64)[order]
        self.items_from = np.searchsorted(number.ravel()[order], np.arange(len(rows) + 1))
        shingles, windows, offsets = [], [], []
        for length in np.unique(self.length):
            of, size = np.flatnonzero(self.length == length), _shingle_size(length)
            for offset in range(length - size + 1):
                key = np.zeros(len(of), np.uint64)
                shingles.append(ta.grams(self.words[of].ravel(), size, np.arange(len(of)) * WINDOW_WORDS + offset) if len(of) else key)
                windows.append(of)
                offsets.append(np.full(len(of), offset))
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        self.shingle, self.window, self.offset = join(shingles, np.uint64), join(windows, np.int64), join(offsets, np.int64)
        self.sizes = sorted({_shingle_size(n) for n in self.length})
        self.keep(np.ones(len(self.shingle), bool))

    def keep(self, chosen: np.ndarray) -> None:
        """Look only for the chosen shingles from now on."""
        order = np.argsort(self.shingle[chosen], kind="stable")
        self.shingle, self.window, self.offset = (x[chosen][order] for x in (self.shingle, self.window, self.offset))
        self.tokens, first = np.unique(self.shingle, return_index=True)
        self.token_from = np.append(first, len(self.shingle))
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.tokens & np.uint64(len(self.maybe) - 1)] = True

    def keep_rarest(self, counts: np.ndarray) -> None:
        """Keep each window's rarest shingle; ``counts`` has the corpus count of each token."""
        token = np.repeat(np.arange(len(self.tokens)), np.diff(self.token_from))
        order = np.lexsort((self.offset, token, counts[token], self.window))
        rarest = np.zeros(len(order), bool)
        _, first = np.unique(self.window[order], return_index=True)
        rarest[order[first]] = True
        self.keep(rarest)

    def places(self, w: ta.Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where a token occurs, and the tokens."""
        at, token = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        room = w.room()
        for size in self.sizes:
            keys = ta.grams(w.hashes, size)
            near = np.flatnonzero(self.maybe[keys & np.uint64(len(self.maybe) - 1)])
            near = near[room[near] >= size]
            k = np.minimum(np.searchsorted(self.tokens, keys[near]), len(self.tokens) - 1)
            same = self.tokens[k] == keys[near]
            at.append(near[same])
            token.append(k[same])
        return np.concatenate(at), np.concatenate(token)

    def occurrences(self, w: ta.Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where windows start, and the windows."""
        at, token = self.places(w)
        n = self.token_from[token + 1] - self.token_from[token]
        entry = np.repeat(self.token_from[token] - np.cumsum(n) + n, n) + np.arange(n.sum())
        doc = w.doc
        home = doc[np.repeat(at, n)]
        start, window = np.repeat(at, n) - self.offset[entry], self.window[entry]
        fits = (start >= w.first[home]) & (start + self.length[window] <= w.first[home + 1])
        start, window = start[fits], window[fits]
        for i in range(WINDOW_WORDS):
            inside = i < self.length[window]
            same = ~inside | (w.hashes[np.minimum(start + i, len(w.hashes) - 1)] == self.words[window, i])
            start, window = start[same], window[same]
        return start, window


def _count_tokens(docs: DataFrame, index: WindowIndex, text: str) -> np.ndarray:
    """How often each token of the index occurs in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.tokens), np.int64)
        for batch in ta.text_chunks(batches, text):
            _, token = index.places(ta.words(batch.column(text), ta.ALPHANUMERIC, lower=True))
            counts += np.bincount(token, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["token", "n"])

    counts = np.zeros(len(index.tokens), np.int64)
    for row in docs.select(text).mapInArrow(run, "token long, n long").groupBy("token").sum("n").toLocalIterator():
        counts[row[0]] = row[1]
    return counts


def mark_benchmark_words(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  ``n_hit`` counts the words inside any window that also occurs
    in an item, and ``items`` lists those items' ids as sorted strings, each
    once.  An item shorter than a window is a window itself.  Null and empty
    texts and items have no words and no hits.  Items without an id count
    towards hits, but are not listed.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    wanted = [c for c in (docs.columns if columns is None else columns) if c.lower() not in ("n_words", "n_hit", "items", "contaminated")]
    marked = docs.select(*wanted, docs[text].alias("__body"), F.lit(None).cast("binary").alias("__marks"), F.array().cast("array<string>").alias("__items"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = WindowIndex([r.id for r in rows], [r.text for r in rows])
        if len(index.tokens):
            index.keep_rarest(_count_tokens(docs, index, text))
        shared = spark.sparkContext.broadcast(index)

        def find(batch: pa.RecordBatch, at: str, shared=shared) -> dict:
            index = shared.value
            w = ta.words(batch.column(at), ta.ALPHANUMERIC, lower=True)
            hit = np.zeros(len(w.hashes), bool)
            listed = [x or [] for x in batch.column("__items").to_pylist()]
            for i, old in enumerate(batch.column("__marks").to_pylist()):
                if old:
                    a, b = w.first[i : i + 2]
                    hit[a:b] = np.unpackbits(np.frombuffer(old, np.uint8), count=b - a)
            if len(index.tokens) and len(hit):
                start, window = index.occurrences(w)
                hit |= ta.covered(len(hit), start, index.length[window])
                for doc, one in np.unique(np.column_stack([w.doc[start], window]), axis=0):
                    listed[doc].extend(index.ids[index.items[index.items_from[one] : index.items_from[one + 1]]])
            n_hit = ta.per_text(hit, w.first)
            marks = [np.packbits(hit[a:b]).tobytes() if n else None for a, b, n in zip(w.first[:-1], w.first[1:], n_hit, strict=True)]
            return {
                "n_words": w.counts,
                "n_hit": n_hit,
                "__marks": pa.array(marks, pa.binary()),
                "__items": pa.array([sorted({i for i in x if i is not None}) for x in listed], pa.list_(pa.string())),
            }

        passed = [*wanted, "__body", "__marks", "__items"] if block + 1 < blocks else [*wanted, "__marks", "__items"]
        marked = _apply(marked, passed, find)
        if block + 1 < blocks:
            marked = stage(marked.drop("n_words", "n_hit"), "decontaminate")
    dirty = (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    return marked.select(*wanted, "n_words", "n_hit", F.col("__items").alias("items"), dirty.alias("contaminated"))


def _apply(marked: DataFrame, passed: list[str], find) -> DataFrame:
    """One block's pass over all documents."""
    fields = ["n_words", "n_hit", "__marks", "__items"]
    rest = [c for c in passed if c not in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.text_chunks(batches, "__body"):
            found = find(batch, "__body")
            arrays = [*(batch.column(c) for c in rest), *(pa.array(found[f]) if isinstance(found[f], np.ndarray) else found[f] for f in fields)]
            yield pa.RecordBatch.from_arrays(arrays, [*rest, *fields])

    types = ", ".join(f"`{c}` {marked.schema[c].dataType.simpleString()}" for c in rest)
    return marked.mapInArrow(run, f"{types}{', ' if types else ''}n_words long, n_hit long, __marks binary, __items array<string>")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = mark_benchmark_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
