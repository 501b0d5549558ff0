"""Token counts of whole texts, by merging byte pairs without making token ids.

A text's symbols form a linked list, and a heap holds its adjacent pairs that
are vocabulary pieces.  The pair of lowest rank is merged again and again.
The count is the number of initial symbols minus the number of merges.
Pieces never reach past the spaces before a word, so a text is counted word by
word and each task remembers the counts of words it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.workspace import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Texts with more tokens than this are marked.
TOKEN_LIMIT = 4096
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000


class PairMerger:
    """Counts the tokens of text under a vocabulary of ranked pieces."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self.ranks = ranks
        self.characters = {piece for piece in ranks if len(piece) == 1}
        self.seen: dict[str, int] = {}
        # Characters that no longer piece holds never merge, so they stand alone.
        joining = re.escape("".join(sorted({c for piece in ranks if len(piece) > 1 for c in piece} - {SPACE})))
        self.units = re.compile(f"{SPACE}*[{joining}]+|{SPACE}+|[^{SPACE}{joining}]").findall

    def merged(self, symbols: str) -> int:
        """The number of tokens of a run of symbols, spaces written as the space mark."""
        rank, n = self.ranks.get, len(symbols)
        count = n if self.characters.issuperset(symbols) else sum(1 if c in self.ranks else len(c.encode()) for c in symbols)
        # A heap entry is a rank above the position of the pair's left symbol.
        heap = [r << 32 | i for i in range(n - 1) if (r := rank(symbols[i : i + 2])) is not None]
        if not heap:
            return count
        heapify(heap)
        piece, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
        piece.append("")
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            # The entry is out of date if either side was merged with another symbol.
            if not piece[i] or j >= n or rank(pair := piece[i] + piece[j]) != entry >> 32:
                continue
            count -= 1
            piece[i], piece[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(pair + piece[k])) is not None:
                    heappush(heap, r << 32 | i)
            h = before[i]
            if h >= 0 and (r := rank(piece[h] + pair)) is not None:
                heappush(heap, r << 32 | h)
        return count

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; a null or empty one has none."""
        if not text:
            return 0
        seen, total = self.seen, 0
        for unit in self.units(SPACE + text.replace(" ", SPACE)):
            n = seen.get(unit)
            if n is None:
                n = self.merged(unit)
                if len(unit) <= 64:
                    if len(seen) >= REMEMBERED_WORDS:
                        seen.clear()
                    seen[unit] = n
            total += n
        return total


@lru_cache(maxsize=2)
def load_merger(model: str) -> PairMerger:
    """The merger of a sentence-piece BPE model file: the higher a piece's score, the lower its rank."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model)
    ids = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    rank = {score: r for r, score in enumerate(sorted({sp.get_score(i) for i in ids}, reverse=True))}
    return PairMerger({sp.id_to_piece(i): rank[sp.get_score(i)] for i in ids})


def count_tokens(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """The documents with ``n_bytes``, ``n_tokens`` and ``over_limit`` in place of their text.

    Counts are those of the model's own library without begin and end marks.
    A null text counts as empty, with no tokens.  Columns that share a name
    with a result are replaced.  ``model`` is a path that every executor has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = load_merger(model)
        for batch in batches:
            texts = batch.column(text_at)
            counts = pa.array([merger.count(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), counts], [*kept, "n_tokens"])

    text_at = "__text"
    source = docs.select(
        *(c for c in docs.columns if c != text and c.lower() not in ("n_bytes", "n_tokens", "over_limit")),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias(text_at),
    )
    kept = [c for c in source.columns if c != text_at]
    schema = ", ".join([*(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in kept), "n_tokens long"])
    return source.mapInArrow(run, schema).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
