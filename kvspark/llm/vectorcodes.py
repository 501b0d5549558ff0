"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The search for the nearest entry works with pivots, some fixed points for each
part of the vectors.  The distances from all parts to their pivots are
computed once and kept.  In each round only the few distances from the
entries to the pivots are new.  By the triangle inequality, the difference
between the two distances to a pivot is a lower bound for the distance from a
part to an entry.  Entries are tried in the order of these bounds, with exact
integers, until no other entry can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.workspace import read_table, stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Whole steps in one unit of a component.
STEPS = 256
PIVOTS = 4
#: Components are below this, so that distances fit into 64 bits.
_LARGEST = 1 << 27
_ROWS = 1 << 14


def _kept(vector: str) -> F.Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & whole


def _integers(column: pa.Array) -> np.ndarray:
    """The vectors in whole steps, as vector, part and component."""
    size = np.unique(np.diff(column.offsets.to_numpy()))
    if len(size) > 1 or size[0] % PARTS:
        raise ValueError(f"vectors must have equal lengths that {PARTS} divides")
    steps = np.floor(column.flatten().to_numpy().astype(np.float64) * STEPS)
    if np.abs(steps).max(initial=0) >= _LARGEST:
        raise OverflowError("components are too large for exact distances")
    return steps.astype(np.int64).reshape(len(column), PARTS, -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def _pivots(books: np.ndarray) -> np.ndarray:
    """For each part some entries that lie far from each other."""
    near = _squares(books, books[:, :1])
    chosen = [books[:, :1]]
    for _ in range(PIVOTS - 1):
        chosen.append(np.take_along_axis(books, near.argmax(1)[:, None, None], 1))
        near = np.minimum(near, _squares(books, chosen[-1]))
    return np.concatenate(chosen, axis=1)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of one codebook to each part, the first of several, and the squared distance.

    ``to_pivots`` has the squared distances from the parts to the pivots.
    """
    known, others = np.sqrt(to_pivots), np.sqrt(_squares(book[:, None], pivots[None]))
    bound = np.zeros((len(parts), len(book)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(known[:, p, None] - others[None, :, p]), out=bound)
    # Room for the rounding of square roots, so that no entry is ruled out that is as near.
    bound -= 1e-12 * (1 + max(known.max(initial=0), others.max(initial=0)))
    best, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    left = np.arange(len(parts))
    while len(left):
        entry = bound.argmin(1)
        low = bound[np.arange(len(left)), entry]
        open_ = (low < np.inf) & (np.maximum(low, 0) ** 2 <= least[left])
        left, bound, entry = left[open_], bound[open_], entry[open_]
        distance = _squares(parts[left], book[entry])
        nearer = (distance < least[left]) | ((distance == least[left]) & (entry < best[left]))
        best[left[nearer]], least[left[nearer]] = entry[nearer], distance[nearer]
        bound[np.arange(len(left)), entry] = np.inf
    return best, least


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with their parts, the nearest entries and the squared distances."""
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            parts = batch.column("parts").flatten().to_numpy().reshape(batch.num_rows, PARTS, -1)
            known = batch.column("to_pivots").flatten().to_numpy().reshape(batch.num_rows, PARTS, -1)
            found = [nearest(parts[:, j], known[:, j], books[j], pivots[j]) for j in range(PARTS)]
            yield batch, parts, *(np.stack(x, axis=1) for x in zip(*found, strict=True))


def _moved(vectors: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the middle of the parts nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, parts, entry, _ in _assigned(batches, books, pivots):
            for j in range(PARTS):
                np.add.at(sums[j], entry[:, j], parts[:, j])
                n[j] += np.bincount(entry[:, j], minlength=n.shape[1])
        at = np.flatnonzero(np.repeat(n.ravel(), books.shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at]), pa.array(n.ravel()[at // books.shape[2]])], ["place", "total", "n"])

    rows = vectors.mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n"))
    moved = books.copy()
    # One row for each component of each entry.
    for place, total, n in rows.collect():
        moved.ravel()[place] = int(total) // n
    return moved


def _hex(codes: np.ndarray) -> pa.Array:
    """Two hex digits for each code of a row, joined."""
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)
    text = np.stack([digits[codes >> 4], digits[codes & 15]], axis=-1).reshape(len(codes), -1)
    offsets = np.arange(len(codes) + 1, dtype=np.int32) * text.shape[1]
    return pa.StringArray.from_buffers(len(codes), pa.py_buffer(offsets), pa.py_buffer(text.tobytes()))


def compress_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``key, label, code, error`` of every vector, and the codebooks by part, entry and component.

    Vectors that are null or hold a null, NaN or infinite component are left
    out.  The codebooks start as the vectors with the smallest keys, null keys
    last; with fewer vectors than entries the codebooks are shorter.  Repeated
    rows each get a code.  Vectors of unequal lengths, or with components of
    half a million or more, are an error.  Without vectors there are no codes
    and the codebooks are empty.
    """
    vectors = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector")).filter(_kept("vector"))
    first = vectors.orderBy(F.asc_nulls_last("key"), "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    types = f"key {vectors.schema['key'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}"
    if not len(first):
        return vectors.select("key", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    books = _integers(first).transpose(1, 0, 2).copy()
    pivots = _pivots(books)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _integers(batch.column("vector"))
            if parts.shape[2] != books.shape[2]:
                raise ValueError("vectors must have equal lengths")
            known = _squares(parts[:, :, None], pivots[None])
            lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x[0].size, x.ravel()) for x in (parts, known)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), *lists], ["key", "label", "parts", "to_pivots"])

    measured = stage(vectors.mapInArrow(measure, f"{types}, parts array<long>, to_pivots array<long>"), "vectors")
    for _ in range(ROUNDS):
        books = _moved(measured, books, pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, entry, distance in _assigned(batches, books, pivots):
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), _hex(entry), pa.array(distance.sum(1))], ["key", "label", "code", "error"])

    return measured.mapInArrow(encode, f"{types}, code string, error long"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = stage(codes, "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
