"""Similarity join of documents on their sets of word shingles.

Two documents are linked if the Jaccard similarity of their sets reaches a
threshold.  Documents with equal sets form a class and are compared once.

Each class lists its tokens (shingles), rare ones first, and indexes only a
prefix of the list, long enough that linked classes always share an entry.
Rare tokens are entries by themselves.  Where a class runs out of rare tokens,
the prefix is extended into the frequent ones, and these are indexed as
combinations of two neighbours in the order, which are much rarer than each.

Classes that share an entry are candidates.  In a large group all are compared
with one member first; comparisons between others follow only where the links
found so far leave the group in several parts, so copies are not compared pair
by pair.  The components are exact, but links inside a part are not all looked
for, so links can't be counted.  Bitmaps rule out most other candidates, and
the rest are verified on their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.llm import textarrays as ta
from kvspark.llm.components import components
from kvspark.workspace import read_table, stage

SHINGLE_WORDS = 5
#: Least similarity of linked documents, as a fraction.
PART, WHOLE = 3, 4
#: Share of each set, in hash order, whose tokens are counted to find the frequent ones.
COUNTED_PERCENT = 35
#: Frequent tokens that are broadcast, at most.
FREQUENT_TOKENS = 1_000_000
#: Entries shared by more classes than this are compared with one member first.
SMALL_GROUP = 6
BUCKET_BYTES = 16 << 20
#: Classes of a divided group that are compared in one task.
BLOCK_CLASSES = 1000
#: Rows of the filter that keeps texts without candidates out of the shuffle; it is broadcast, so this bounds its size.
FILTER_ROWS = 1 << 20


def shingle_sets(w: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in hash order, and each text's first one."""
    size, room = w.counts, w.room()
    at = np.flatnonzero(room >= SHINGLE_WORDS)
    hashes, doc = ta.grams(w.hashes, SHINGLE_WORDS)[at], w.doc[at]
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    if len(short):
        whole = np.array([ta.grams(w.hashes[w.first[i] : w.first[i + 1]], int(size[i]))[0] for i in short], np.uint64)
        hashes, doc = np.concatenate([hashes, whole]), np.concatenate([doc, short])
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order], kind="stable")]
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(size) + 1))


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(ta.words(column, lower=True))


def _class_keys(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, never 0 for a set that has tokens; 0 for an empty one."""
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(ta.mix(tokens), dtype=np.uint64, out=sums[1:])
    size = np.diff(first)
    keys = ta.mix(np.diff(sums[first]) + size.astype(np.uint64)) >> np.uint64(1) | np.uint64(1)
    return np.where(size > 0, keys, np.uint64(0)).astype(np.int64)


def _bitmap(tokens: np.ndarray) -> bytes:
    """Parity of the tokens that fall on each bit; the size is a power of two of at least twice the set's."""
    bits = 1 << max(6, int(2 * len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens >> np.uint64(20)) & np.uint64(bits - 1), minlength=bits) & 1 > 0, bitorder="little").tobytes()


def _may_link(a: bytes, b: bytes, n: int, m: int) -> bool:
    """False only if the bitmaps differ in more bits than linked sets can differ in tokens."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(x) != len(y):
        x, y = (x, np.bitwise_xor(*y.reshape(2, -1))) if len(x) < len(y) else (np.bitwise_xor(*x.reshape(2, -1)), y)
    return int(np.bitwise_count(x ^ y).sum()) * (WHOLE + PART) <= (WHOLE - PART) * (n + m)


def classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n_shingles, class, bits`` of every document."""

    def describe(batch: pa.RecordBatch, at: str) -> dict:
        tokens, first = _sets(batch.column(at))
        bits = [_bitmap(tokens[a:b]) if a < b else None for a, b in zip(first[:-1], first[1:], strict=True)]
        return {"n_shingles": np.diff(first), "class": _class_keys(tokens, first), "bits": pa.array(bits, pa.binary())}

    return ta.with_text_results(docs.select(F.col(key).alias("id"), text), ["id"], "n_shingles long, class long, bits binary", lambda: describe, text)


def _deal(batches: Iterator[pa.RecordBatch], text: str, buckets: int, choose) -> Iterator[pa.RecordBatch]:
    """The rows that ``choose`` makes of the sets, each once per batch, packed by ranges of their hashes."""
    for batch in ta.text_chunks(batches, text, 4 * ta.CHUNK_BYTES):
        parts = []
        for part in ta.text_chunks([batch], text):
            tokens, first = _sets(part.column(0))
            entry, doc = choose(tokens, first)
            parts.append((entry, _class_keys(tokens, first)[doc]))
        entry, key = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((key, entry))
        entry, key = entry[order], key[order]
        new = np.ones(len(entry), bool)
        new[1:] = (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])
        entry, key = entry[new], key[new]
        cuts = np.searchsorted((entry >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
        some = np.flatnonzero(np.diff(cuts))
        blobs = lambda x: pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in some], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), blobs(entry), blobs(key)], ["bucket", "entries", "classes"])


def _unpack(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def frequent_tokens(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """The most frequent tokens, in order.  Only the speed of the join depends on which ones these are.

    Counted are the tokens that stand early in the hash order of a set, where prefixes would take them from.
    """

    def early(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = np.diff(first)
        doc = np.repeat(np.arange(len(size)), size)
        at = np.flatnonzero(np.arange(len(tokens)) - first[doc] <= size[doc] * COUNTED_PERCENT // 100)
        return tokens[at], doc[at]

    def count(table: pa.Table) -> pa.Table:
        tokens, n = np.unique(_unpack(table, "entries", np.uint64), return_counts=True)
        often = n > SMALL_GROUP
        return pa.table({"token": tokens[often].view(np.int64), "n": n[often]})

    rows = docs.select(text).mapInArrow(lambda batches: (b.select([0, 1]) for b in _deal(batches, text, buckets, early)), "bucket int, entries binary")
    most = rows.groupBy("bucket").applyInArrow(count, "token long, n long").orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS)
    return np.sort(most.select("token").toArrow().column(0).to_numpy().view(np.uint64))


def _entries(tokens: np.ndarray, first: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each set and the set of each: rare tokens, then pairs of frequent ones."""
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), size)
    common = np.zeros(len(tokens), bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
    order = np.lexsort((np.arange(len(tokens)), common, doc))
    tokens, common = tokens[order], common[order]
    place = np.arange(len(tokens)) - np.repeat(first[:-1], size)
    rare = size - ta.per_text(common, first)
    # A linked set lacks at most a quarter of the tokens.  It breaks at most half as many pairs as there are tokens.
    enough = size * (WHOLE - PART) // WHOLE + 1
    need = np.where(rare >= enough, enough, size // 2 + 1)
    single = ~common & (place < need[doc])
    paired = np.zeros(len(tokens), bool)
    paired[:-1] = common[:-1] & (doc[:-1] == doc[1:]) & (place[:-1] < need[doc[:-1]])
    at = np.flatnonzero(paired)
    pairs = ta.mix(tokens[at] * np.uint64(31) + ta.mix(tokens[at + 1]))
    return np.concatenate([tokens[single], pairs]), np.concatenate([doc[single], doc[at]])


def _candidates(entry: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``entry, a, b`` from index rows: pairs of classes, and for large groups also each member as ``entry, a, a``."""
    order = np.lexsort((key, entry))
    entry, key = entry[order], key[order]
    new = np.ones(len(entry), bool)
    new[1:] = (entry[1:] != entry[:-1]) | (key[1:] != key[:-1])
    entry, key = entry[new], key[new]
    start = np.flatnonzero(np.append(True, entry[1:] != entry[:-1])) if len(entry) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(entry)))
    head, group = np.repeat(start, size), np.repeat(size, size)
    place = np.arange(len(entry)) - head
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((group <= SMALL_GROUP) & (place >= step))
        found.append((np.zeros(len(at), np.uint64), key[at - step], key[at]))
    large = np.flatnonzero(group > SMALL_GROUP)
    found.append((np.zeros(len(large), np.uint64), key[head[large]], key[large]))
    pairs = [np.concatenate(x) for x in zip(*found, strict=True)]
    pairs = np.unique(np.column_stack([pairs[1], pairs[2]])[pairs[1] != pairs[2]], axis=0)
    return np.concatenate([np.zeros(len(pairs), np.uint64), entry[large]]), np.append(pairs[:, 0], key[large]), np.append(pairs[:, 1], key[large])


def candidate_rows(docs: DataFrame, text: str, frequent: np.ndarray, buckets: int) -> DataFrame:
    """``entry, a, b``: candidate pairs with ``entry`` 0, and members ``a`` of entries that many classes share."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deal(batches, text, buckets, lambda tokens, first: _entries(tokens, first, shared.value))

    def compare(table: pa.Table) -> pa.Table:
        entry, a, b = _candidates(_unpack(table, "entries", np.uint64), _unpack(table, "classes", np.int64))
        return pa.table({"entry": entry.view(np.int64), "a": a, "b": b})

    rows = docs.select(text).mapInArrow(index, "bucket int, entries binary, classes binary")
    return rows.groupBy("bucket").applyInArrow(compare, "entry long, a long, b long")


def _likely_asked(docs: DataFrame, key: str, asked: DataFrame) -> DataFrame:
    """The documents whose ids are in ``asked`` and some others: a Bloom filter of 64 bits a row, of bounded size.

    With too many ids for its size it lets all documents pass, and the join that follows shuffles them.
    """
    row = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_ROWS))
    bit = lambda name: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(F.xxhash64(name), 32), F.lit(64)).cast("int"))
    marks = asked.groupBy(row("id").alias("__row")).agg(F.bit_or(bit("id")).alias("__bits"))
    return docs.join(F.broadcast(marks), (row(key) == F.col("__row")) & (F.col("__bits").bitwiseAND(bit(key)) != 0), "left_semi")


def _verify(pairs: DataFrame, kinds: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Those of the pairs ``a, b`` of classes that are linked."""
    side = lambda s: kinds.select(F.col("class").alias(s), F.col("id").alias(f"id_{s}"), F.col("n_shingles").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
    near = (WHOLE * F.least("n_a", "n_b") >= PART * F.greatest("n_a", "n_b"))
    described = pairs.join(side("a"), "a").join(side("b"), "b").filter(near)

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("bits_a", "bits_b", "n_a", "n_b")]
            may = pa.array([_may_link(*x) for x in zip(*columns, strict=True)], pa.bool_())
            yield batch.select(["a", "b", "id_a", "id_b"]).filter(may)

    id_kind = docs.schema[key].dataType.simpleString()
    left = stage(described.mapInArrow(rule_out, f"a long, b long, id_a {id_kind}, id_b {id_kind}"), "candidates")
    asked = left.select(F.col("id_a").alias("id"), F.col("a").alias("class")).union(left.select("id_b", "b")).distinct()
    texts = _likely_asked(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", asked).join(asked, "id").select("class", "text")
    both = left.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.text_chunks([batch], "text_a"):
                (x, first_x), (y, first_y) = _sets(part.column("text_a")), _sets(part.column("text_b"))
                n, m = np.diff(first_x), np.diff(first_y)
                doc = np.concatenate([np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(m)), m)])
                tokens = np.concatenate([x, y])
                order = np.lexsort((tokens, doc))
                same = (tokens[order][1:] == tokens[order][:-1]) & (doc[order][1:] == doc[order][:-1])
                shared = np.bincount(doc[order][1:][same], minlength=len(n)) if len(order) else n
                linked = (n > 0) & (m > 0) & (WHOLE * shared >= PART * (n + m - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(measure, "a long, b long").distinct()


def _divided(members: DataFrame, parts: DataFrame) -> DataFrame:
    """``entry, node, part, apart`` of the groups whose members are in several parts; ``apart`` from the largest."""
    named = members.join(parts, "node", "left").select("entry", "node", F.coalesce("component", "node").alias("part"))
    main = named.groupBy("entry", "part").agg(F.count("*").alias("n")).groupBy("entry").agg(F.max(F.struct("n", "part")).alias("most"), F.count("*").alias("parts"))
    return named.join(main.filter("parts > 1"), "entry").select("entry", "node", "part", (F.col("part") != F.col("most.part")).alias("apart"))


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    while bits.shape[1] > size:
        bits = np.bitwise_xor(*np.split(bits, 2, axis=1))
    return bits


def _near(bits: list[bytes], n: np.ndarray, part: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rows ``i, j, difference`` of members in different parts whose bitmaps allow a link."""
    size = np.array([len(x) // 8 for x in bits])
    found = [np.zeros((0, 3), np.int64)]
    for one in np.unique(size):
        for other in (one // 2, one, 2 * one):
            x, y = left[size[left] == one], right[size[right] == other]
            if not len(x) or not len(y):
                continue
            least = min(one, other)
            pack = lambda rows: _fold(np.frombuffer(b"".join(bits[i] for i in rows), np.uint64).reshape(len(rows), -1), least)
            a, b = pack(x), pack(y)
            for i, row in zip(x, a, strict=True):
                apart = np.bitwise_count(b ^ row).sum(1).astype(np.int64)
                fits = (part[y] != part[i]) & (apart * (WHOLE + PART) <= (WHOLE - PART) * (n[y] + n[i])) & (WHOLE * np.minimum(n[y], n[i]) >= PART * np.maximum(n[y], n[i]))
                found.append(np.column_stack([np.full(fits.sum(), i), y[fits], apart[fits]]))
    return np.concatenate(found)


def _between_parts(members: DataFrame, parts: DataFrame, kinds: DataFrame, nearest: int | None) -> DataFrame:
    """Pairs of members of one group that are in different parts, for each only the ``nearest`` or all.

    Groups with the same members are compared once.  Groups that overlap are
    compared as one if that takes fewer comparisons than each by itself, so
    neither a passage in many entries nor a long chain of small groups costs
    more than it must.  Blocks of bounded size share the work, and no pair
    leaves its task unless its bitmaps allow a link.
    """
    split = stage(_divided(members, parts), "split")
    signs = [F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"sign{i}") for i in (0, 1)]
    groups = split.groupBy("entry").agg(F.min("node").alias("b"), F.count("*").alias("n"), *signs)
    groups = groups.groupBy("b", "n", "sign0", "sign1").agg(F.min("entry").alias("entry")).select("entry", "b", "n")
    kept = stage(split.select("entry", "node", "part").join(groups, "entry"), "groups")
    placed = kept.join(components(kept.select(F.col("node").alias("a"), "b").distinct()), "node")
    # Each member of a group meets all n members, so these sums count comparisons.
    # Nodes are summed first, since a distinct count would send all rows of a component to one task.
    meetings = placed.groupBy("component", "node").agg(F.sum("n").alias("n"))
    costs = meetings.groupBy("component").agg(F.count("*").cast("double").alias("all"), F.sum("n").alias("each"))
    group = F.when(F.col("all") * F.col("all") <= F.col("each"), F.col("component")).otherwise(F.col("entry"))
    nodes = placed.join(costs, "component").select(group.alias("group"), "node", "part").distinct()
    nodes = stage(nodes.join(kinds.select(F.col("class").alias("node"), "n_shingles", "bits"), "node"), "nodes")
    blocks = nodes.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    placed = nodes.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("group", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "node", "part", "n_shingles", "bits")

    def compare(named: tuple, table: pa.Table) -> pa.Table:
        node, part, n, own = (table.column(c).to_numpy() for c in ("node", "part", "n_shingles", "own"))
        left, right = np.flatnonzero(own == named[1].as_py()), np.flatnonzero(own == named[2].as_py())
        pairs = _near(table.column("bits").to_pylist(), n, part, left, right)
        if nearest:
            pairs = np.concatenate([pairs, pairs[:, [1, 0, 2]]])
            pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))]
            place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
            pairs = pairs[place < nearest]
        ends = np.unique(np.sort(node[pairs[:, :2]], axis=1), axis=0)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return dealt.groupBy("group", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def _linked_classes(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's class, one row for each class that has shingles, and the components of linked classes."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    described = stage(classes(docs, key, text), "classes")
    kinds = stage(described.filter("n_shingles > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")), "kinds")
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    rows = stage(candidate_rows(docs, text, frequent_tokens(docs, text, buckets), buckets), "entries")
    done = stage(rows.filter("a != b").select("a", "b").distinct(), "pairs")
    links = stage(_verify(done, kinds, docs, key, text), "links")
    members = rows.filter("a = b").select("entry", F.col("a").alias("node")).distinct()
    # Members of different parts meet those nearest to them first.  Few parts are left when all others meet.
    for nearest in (2, None):
        across = stage(_between_parts(members, components(links), kinds, nearest), "across")
        if across.isEmpty():
            break
        more = stage(across.join(done, ["a", "b"], "left_anti"), "pairs")
        links = stage(links.union(_verify(more, kinds, docs, key, text)), "links")
        done = done.union(more)
    return described, kinds, components(links)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``key``, ``n_shingles`` and ``component_id``, the smallest key it reaches by links.

    A set holds the distinct runs of five words, A-Z lower-cased; a text with
    fewer words is one shingle.  Null, empty and blank texts have an empty set
    and are linked with nothing.  Keys are unique integers; rows that repeat a
    key get the same component if their texts are linked.
    """
    with ta.small_batches(docs.sparkSession):
        described, kinds, parts = _linked_classes(docs, key, text)
    named = kinds.join(parts.withColumnRenamed("node", "class"), "class", "left").select("class", "id", F.coalesce("component", "class").alias("part"))
    names = named.groupBy("part").agg(F.min("id").alias("component_id")).join(named, "part").select("class", "component_id")
    result = described.join(names, "class", "left")
    return result.select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle counts and near-duplicate components of all documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
