"""Packing of tokenized documents into sequences of fixed length.

How many pieces there are of each length is all that a packing depends on.
That histogram has one entry per length, however large the corpus, so the
driver can plan with it.  A configuration is a multiset of lengths that fits
into a sequence, and the fewest sequences that hold the histogram are a
covering linear program over configurations.  Multiplicative weights solve it:
lengths that are not covered well gain weight, and a knapsack by dynamic
programming finds the configuration that is worth most.  The solution is
rounded down, and what remains is filled by the same pricing.

Spark then gives each piece its place: pieces of one length are numbered, and
the plan says which sequences hold which numbers.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvspark.workspace import read_table, stage

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Ends every document.
END_ID = 0
#: Rounds of multiplicative weights.
PRICING_ROUNDS = 200
#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 20_000
REMEMBERED_WORDS = 1_000_000

# The tokenizer never joins characters across these units, so each is encoded once and remembered.
_UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python and the tokenizer differ on whether these are white space; the second part is a special token's start.
_UNUSUAL = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")


_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class WordEncoder:
    """Token ids of texts as packed little-endian 32-bit integers.

    The vocabulary is that of a ``tokenizers`` file whose ids follow its merge
    order.  Words go through ``tiktoken``, which gives the same ids for them
    in a fraction of the time; unusual texts go through ``tokenizers`` itself.
    """

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.encoding = Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.seen: dict[str, bytes] = {}

    def texts(self, texts: list[str]) -> Iterator[bytes]:
        units = [None if any(c in t for c in _UNUSUAL) else _UNITS.findall(t) for t in texts]
        seen = self.seen
        if len(seen) >= REMEMBERED_WORDS:
            seen.clear()
        new = [u for u in {u for of in units if of for u in of} if u not in seen]
        encode = self.encoding.encode_ordinary
        seen.update((u, array("I", encode(u)).tobytes()) for u in new)
        for text, of in zip(texts, units, strict=True):
            yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if of is None else b"".join([seen[u] for u in of])


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents' token ids with an end id, cut into pieces of at most ``size``.

    Only documents longer than ``size`` are cut, and then only their first
    piece may be shorter.  Returns ``key, piece, start, length, ids_crc32,
    ids``.  A null text counts as empty and is one piece with the end id.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            # A few texts at a time keep the units of long texts out of memory.
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows = []
                for row, ids in enumerate(encoder.texts([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    total = len(ids) // 4
                    cuts = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        of = ids[4 * a : 4 * b]
                        rows.append((row, piece, a, b - a, zlib.crc32(of), of))
                of, *columns = zip(*rows, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    [key, "piece", "start", "length", "ids_crc32", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def _best_configuration(prices: np.ndarray, lengths: np.ndarray, size: int) -> list[int]:
    """The multiset of lengths within ``size`` whose prices add up to most; an unbounded knapsack."""
    price = np.full(size + 1, -np.inf)
    price[lengths] = prices
    least = int(lengths.min())
    # ``value`` runs backwards, so that the lengths that fit into each room are a plain slice.
    value, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(least, size + 1):
        worth = value[size - room + least :] + price[least : room + 1]
        best = int(worth.argmax())
        value[size - room], last[room] = worth[best], best + least
    found, room = [], size
    while room >= least:
        found.append(int(last[room]))
        room -= found[-1]
    return found


def plan_configurations(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Configurations and how many sequences use each, together holding exactly the counted pieces."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [([size], int(left[size]))] if left[size] else []
    left[size] = 0
    lengths = np.flatnonzero(left)
    if not len(lengths):
        return plan

    # Covering program: each round puts one configuration into the mean solution and cheapens what it covers.
    need, covered = left[lengths].astype(float), np.zeros(len(lengths))
    worth, used = lengths / size, Counter()
    bins = max(1.0, float(need @ lengths) / size)
    for _ in range(PRICING_ROUNDS):
        best = _best_configuration(worth / worth.max() + 1e-9 * lengths, lengths, size)
        used[tuple(sorted(best, reverse=True))] += 1
        np.add.at(covered, np.searchsorted(lengths, best), bins / PRICING_ROUNDS)
        worth = lengths / size * np.exp(-0.5 * np.minimum(covered / need, 4))
    for configuration, n in used.most_common():
        part = Counter(configuration)
        times = min(int(n * bins / PRICING_ROUNDS), *(int(left[k]) // m for k, m in part.items()))
        if times:
            plan.append((list(configuration), times))
            for k, m in part.items():
                left[k] -= times * m

    while len(lengths := np.flatnonzero(left)):
        # Long pieces are hard to place later, so they are worth a little more than their length.
        part: Counter = Counter()
        room = size
        if left.sum() > len(lengths):
            for k, m in Counter(_best_configuration(lengths / size + 1e-4 * (lengths / size) ** 2, lengths, size)).items():
                part[k] = min(m, int(left[k]))
                room -= k * part[k]
        while room >= lengths[0]:
            fit = lengths[: np.searchsorted(lengths, room, "right")]
            fit = fit[left[fit] > [part[int(k)] for k in fit]]
            if not len(fit):
                break
            part[int(fit[-1])] += 1
            room -= int(fit[-1])
        times = min(int(left[k]) // m for k, m in part.items())
        plan.append((sorted(part.elements(), reverse=True), times))
        for k, m in part.items():
            left[k] -= times * m
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """By length: the first piece number, first sequence, pieces per sequence and offset of each configuration."""
    places: dict[int, list] = {}
    taken: Counter = Counter()
    sequence = 0
    for configuration, times in plan:
        offset = 0
        for length, m in Counter(configuration).items():
            places.setdefault(length, []).append((taken[length], sequence, m, offset))
            taken[length] += times * m
            offset += m * length
        sequence += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, in as few sequences of ``size`` tokens as the plan finds.

    ``pieces`` has ``length``, from 1 to ``size``, and must give the same rows
    each time it is read.  Equal rows get places of their own.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    columns = pieces.columns
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    places = spark.sparkContext.broadcast(_places(plan_configurations(counts, size)))

    parts = 1 + sum(counts.values()) // NUMBERED_TOGETHER
    dealt = pieces.withColumn("__part", F.pmod(F.xxhash64(*columns), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "__part").agg(F.count("*").alias("n")).select("length", "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__part").orderBy(*columns)) - 1
    numbered = dealt.withColumn("__within", within).join(earlier, ["length", "__part"]).select(*columns, (F.col("__before") + F.col("__within")).alias("__number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("__number").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for k in np.unique(length):
                of = np.flatnonzero(length == k)
                table = places.value[int(k)]
                first, start, each, at = table[np.searchsorted(table[:, 0], number[of], "right") - 1].T
                sequence[of] = start + (number[of] - first) // each
                offset[of] = at + (number[of] - first) % each * k
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, f"{types}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every piece of every document stands: ``key, piece, start, length, ids_crc32, sequence_id, offset``."""
    return pack(stage(token_pieces(docs, tokenizer, key=key, text=text).drop("ids"), "pieces"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
