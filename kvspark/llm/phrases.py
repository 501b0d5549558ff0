"""Set phrases of two and three words, and how much more often they occur than chance predicts.

A phrase can only be frequent if all shorter phrases in it are.  So words are
counted first; then pairs of neighbouring frequent words, and then triples of
which both pairs are frequent, are screened: tasks report the phrases they
see with counts that stop at the threshold, and those whose counts add up to
it are frequent.  Where no count stopped, the sum is exact.  The others, which
are dense in some texts, are dealt out to partitions, each of which builds a
double-array trie of its own.  The corpus is read once more: what looks like
one of them goes to the partition that has it, and the trie there counts where
the words lead.  So each phrase of a text is looked up in one trie only,
however many there are.

Between the steps the corpus is kept as runs of word hashes without the rare
words.  What is broadcast has a fixed bound: filters of ``FILTER_ROWS`` words.
A trie has about ``TRIE_PHRASES`` phrases at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvspark.llm import textarrays as ta
from kvspark.llm.wordtrie import WordTrie
from kvspark.workspace import read_table, stage

#: Least occurrences of a phrase.
MIN_COUNT = 10
#: A phrase goes if a longer one makes up so many percent of its occurrences.
COVERED_PERCENT = 50
SCORE_UNIT = 1_000_000
TOP_PHRASES = 2000
#: The language of texts that name none.
NO_LANGUAGE = "und"
#: Phrases of one trie at most, about; with more candidates, there are more tries.
TRIE_PHRASES = 1 << 19
#: 64-bit words of the filter of frequent words or pairs.
FILTER_ROWS = 1 << 20
#: Word positions that a task looks at together.
POSITIONS = 1 << 19
#: Words of one row of the kept runs, about; Spark reads thousands of rows at a time.
_ROW_WORDS = 1 << 8
#: Rows that a task hands back at a time.
_ROWS = 1 << 16

_ENDS = ta.byte_table([(0x0A, 0x0D)] + [(ord(c), ord(c)) for c in ".,;:!?"])
_WORDS = ~(_ENDS | ta.byte_table([(0x20, 0x20), (0x09, 0x09)]))
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the third word of a pair in the tries; hashes of words are odd.
_NO_WORD = np.uint64(2)


def _hashed_words(batch: pa.RecordBatch) -> tuple[ta.Words, np.ndarray, np.ndarray, pa.Array]:
    """The words of a batch, a hash of each with its language, whether it starts a piece, and the languages by text."""
    w = ta.words(batch.column("text"), _WORDS, lower=True)
    langs = batch.column("lang").dictionary_encode()
    names = ta.words(langs.dictionary, np.ones(256, bool))
    salt = np.ones(len(langs.dictionary), np.uint64)
    salt[names.doc] = names.hashes
    text = w.doc
    hashes = ta.mix(w.hashes + ta.mix(salt)[langs.indices.to_numpy()][text]) | np.uint64(1)
    piece = np.append(0, np.cumsum(_ENDS[w.data]))[w.start]
    new = np.ones(len(hashes), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    return w, hashes, new, langs


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    taken = data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(taken)]).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``hash, lang, word, n`` of the words, and rows without a word that count all words of a language."""
    for batch in ta.text_chunks(batches):
        w, hashes, _, langs = _hashed_words(batch)
        some, at, n = np.unique(hashes, return_index=True, return_counts=True)
        lang = langs.indices.to_numpy()
        total = np.bincount(lang[w.doc], minlength=len(langs.dictionary))
        words = pa.concat_arrays([_strings(w.data, w.start[at], w.end[at]), pa.nulls(len(total), pa.string())])
        of = langs.dictionary.take(pa.array(np.append(lang[w.doc[at]], np.arange(len(total)))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, np.zeros(len(total), np.uint64)).view(np.int64)), of, words, pa.array(np.append(n, total))], ["hash", "lang", "word", "n"]
        )


def _place(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys & np.uint64(FILTER_ROWS - 1), np.uint64(1) << (keys >> np.uint64(40) & np.uint64(63))


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ta.mix(a * _PAIR + b)


def _filter(rows: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """A filter that all keys of the rows pass, and few others while there are fewer than its bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, bit = _place(keys(batch))
            yield pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)), pa.array(bit.view(np.int64))], ["row", "bits"])

    marks = rows.mapInArrow(mark, "row long, bits long").groupBy("row").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_ROWS, np.uint64)
    bits[marks.column("row").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    row, bit = _place(keys)
    return bits[row] & bit != 0


def _hashes(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).to_numpy().view(np.uint64)


def _pair_key(batch: pa.RecordBatch) -> np.ndarray:
    return _pair_keys(_hashes(batch, "a"), _hashes(batch, "b"))


def _runs(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``run``: the hashes of frequent words in text order, with a zero before each run of neighbours; single ones are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(_filter(frequent, lambda b: _hashes(b, "hash")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.text_chunks(batches):
            _, hashes, new, _ = _hashed_words(batch)
            often = _passes(shared.value, hashes)
            joined = np.zeros(len(hashes) + 1, bool)
            joined[1:-1] = often[1:] & often[:-1] & ~new[1:]
            at = np.flatnonzero(joined[1:] | joined[:-1])
            heads = np.cumsum(~joined[at])
            run = np.zeros(len(at) + (heads[-1] if len(at) else 0), np.uint64)
            run[np.arange(len(at)) + heads] = hashes[at]
            starts = np.append(np.flatnonzero(run == 0), len(run))
            cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, len(run) + _ROW_WORDS, _ROW_WORDS).clip(max=len(run)))])
            rows = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(run)])
            yield pa.RecordBatch.from_arrays([rows], ["run"])

    return docs.mapInArrow(cut, "run binary")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The runs of a task, ``POSITIONS`` or more at a time, with zeros at the end."""
    held, size = [], 0
    for batch in batches:
        for run in batch.column("run"):
            held.append(run.as_buffer())
            size += len(held[-1]) // 8
            if size >= POSITIONS:
                yield np.frombuffer(b"".join([*held, bytes(24)]), np.uint64)
                held, size = [], 0
    if size:
        yield np.frombuffer(b"".join([*held, bytes(24)]), np.uint64)


def _sliced(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(columns[0]), _ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(x[at : at + _ROWS]) for x in columns], ["a", "b", "c", "n"])


def _seen(runs: DataFrame, wanted: dict[int, np.ndarray | None], pairs: np.ndarray | None = None, most: int = 2**31 - 1) -> DataFrame:
    """``a, b, c, n``: phrases that tasks see, with counts of up to ``most``; ``c`` is 0 for pairs.

    There are several rows for a phrase.  ``wanted`` has the lengths and a
    filter for each, if any.  Triples count only if both of their pairs pass
    the filter ``pairs``.
    """
    shared = runs.sparkSession.sparkContext.broadcast((wanted, pairs))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, pairs = shared.value
        for run in _stretches(batches):
            key, near = run, run != 0
            for words in range(2, max(wanted) + 1):
                key, near = _pair_keys(key[:-1], run[words - 1 :]), near[:-1] & near[1:]
                if words == 2 and pairs is not None:
                    near &= _passes(pairs, key)
                if words not in wanted:
                    continue
                at = np.flatnonzero(near if wanted[words] is None else near & _passes(wanted[words], key))
                _, first, n = np.unique(key[at], return_index=True, return_counts=True)
                at = at[first]
                third = run[at + 2] if words == 3 else np.zeros(len(at), np.uint64)
                yield from _sliced([run[at].view(np.int64), run[at + 1].view(np.int64), third.view(np.int64), np.minimum(n, most).astype(np.int32)])

    return runs.mapInArrow(report, "a long, b long, c long, n int")


def _screen(runs: DataFrame, words: int, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``a, b, c, n``: the phrases of so many words that occur ``least`` times, and how often; ``n`` is 0 where a count stopped."""
    # Dealt out first: a table of all phrases that a task sees takes much memory and saves few rows.
    seen = _seen(runs, {words: None}, pairs, least).repartition("a", "b", "c")
    seen = seen.groupBy("a", "b", "c").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    return seen.filter(F.col("n") >= least).select("a", "b", "c", F.when(F.col("most") < least, F.col("n")).otherwise(0).alias("n"))


def _phrases(batch: pa.RecordBatch) -> np.ndarray:
    """The word hashes of a batch of phrases, three in a row."""
    phrases = np.column_stack([_hashes(batch, c) for c in "abc"])
    phrases[phrases[:, 2] == 0, 2] = _NO_WORD
    return phrases


def _count_in_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, c, n`` of the candidates of a partition, which come first, with ``n`` 0; what was seen in texts follows."""
    known, held, size, trie = [], [], 0, None
    counts = np.zeros(0, np.int64)

    def add() -> None:
        text, times = np.concatenate([x for x, _ in held]), np.concatenate([n for _, n in held])
        trie.count(text.ravel(), 3, counts, np.arange(0, text.size, 3), times)

    for batch in batches:
        phrases, n = _phrases(batch), batch.column("n").to_numpy()
        if trie is None:
            known.append(phrases[n == 0])
            if not n.any():
                continue
            known = np.concatenate(known)
            if not len(known):
                return
            trie = WordTrie(known)
            counts = np.zeros(len(trie.check), np.int64)
        held.append((phrases[n > 0], n[n > 0]))
        size += len(n)
        if size >= POSITIONS // 4:
            add()
            held, size = [], 0
    if trie is not None:
        if held:
            add()
        known[known == _NO_WORD] = 0
        yield from _sliced([*known.view(np.int64).T, counts[trie.ends]])


def _count(runs: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """``a, b, c, n``: how often each phrase occurs; those with an ``n`` of 0 are counted."""
    found = pairs.union(triples)
    dense = found.filter("n = 0")
    wanted = {2: _filter(pairs.filter("n = 0"), _pair_key), 3: _filter(triples.filter("n = 0"), lambda b: _pair_keys(_pair_key(b), _hashes(b, "c")))}
    tries = max(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(dense.count() / TRIE_PHRASES))
    dealt = dense.union(_seen(runs, wanted)).repartition(tries, "a", "b", "c").sortWithinPartitions("n")
    return found.filter("n > 0").union(stage(dealt.mapInArrow(_count_in_trie, "a long, b long, c long, n long"), "phrases"))


def _score(both: str, left: str, right: str) -> Column:
    """How many times as often two parts stand together as alone, in whole millionths; exact up to 10^16 occurrences."""
    wide = lambda c: f"cast({c} as decimal(19,0))"
    return F.expr(f"({wide(both)} * {wide(both)} * {SCORE_UNIT}) div ({wide(left)} * {wide(right)})")


def _scored(counted: DataFrame, words: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases that no longer one covers, each cut where its score is lowest."""
    word = lambda name, side, n: words.select(F.col("hash").alias(name), F.col("word").alias(f"word_{name}"), F.col("n").alias(n), *side)
    pairs = counted.filter("c = 0").join(word("a", ["lang"], "l"), "a").join(word("b", [], "r"), "b").select("a", "b", "lang", "word_a", "word_b", "n", "l", "r")
    pairs = stage(pairs, "pairs")
    triples = counted.filter("c != 0")
    longest = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    short = pairs.join(longest, ["a", "b"], "left").filter(f"longer is null or 100 * longer < {COVERED_PERCENT} * n")
    short = short.select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), "l", "r", _score("n", "l", "r").alias("score"))
    head = pairs.select("a", "b", "lang", "word_a", "word_b", F.col("l").alias("l1"), F.col("n").alias("l2"))
    tail = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("word_b").alias("word_c"), F.col("n").alias("r1"), F.col("r").alias("r2"))
    long = triples.join(head, ["a", "b"]).join(tail, ["b", "c"])
    long = long.withColumns({"first": _score("n", "l1", "r1"), "second": _score("n", "l2", "r2")})
    cut = lambda one, two: F.when(F.col("first") <= F.col("second"), F.col(one)).otherwise(F.col(two))
    phrase = F.concat_ws(" ", "word_a", "word_b", "word_c")
    long = long.select("lang", phrase.alias("phrase"), F.col("n").alias("a"), cut("l1", "l2").alias("l"), cut("r1", "r2").alias("r"), cut("first", "second").alias("score"))
    return short.union(long)


def _counted(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words and the number of all words by language, and ``a, b, c, n`` of the frequent phrases."""
    seen = docs.mapInArrow(_count_words, "hash long, lang string, word string, n long").groupBy("hash", "lang", "word").agg(F.sum("n").alias("n"))
    words = stage(seen.filter(f"word is null or n >= {min_count}"), "words")
    frequent = words.filter("word is not null")
    if not frequent.groupBy("hash").count().filter("count > 1").isEmpty():
        raise ArithmeticError("two words have the same hash")
    runs = stage(_runs(docs, frequent.select("hash")), "runs")
    pairs = stage(_screen(runs, 2, min_count), "candidates")
    triples = stage(_screen(runs, 3, min_count, _filter(pairs, _pair_key)), "candidates")
    return words, _count(runs, pairs, triples)


def set_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and end pieces at ``.,;:!?`` and line breaks;
    words end at spaces and tabs.  A phrase has two or three words of one piece
    and occurs ``a`` times, ``min_count`` or more.  ``l`` and ``r`` are the
    occurrences of its parts where it is cut, and ``n`` those of all words of
    the language.  A null language is ``und``; null and empty texts have no
    words.  Repeated rows count each time.  Ties go by count, then by phrase.
    """
    docs = docs.select("text", F.coalesce(docs["lang"].cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    with ta.small_batches(docs.sparkSession):
        words, counted = _counted(docs, min_count)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First ranked in parts, so that no task gets all phrases of a language.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    best = _scored(counted, words.filter("word is not null")).withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = words.filter("word is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set phrases of each language of the documents."""
    return set_phrases(read_table(spark, data_dir, "documents"))
