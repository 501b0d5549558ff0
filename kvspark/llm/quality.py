"""Quality rules on repetition: how many characters of a text lie inside repeated n-grams and lines.

Texts that say the same thing again and again teach a model to do so.  For
each text the rules hash all n-grams of several lengths and all lines, find
those that occurred earlier in the same text, and measure the characters
inside them.  Overlapping repeats count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kvspark.llm import textarrays as ta
from kvspark.workspace import read_table

MIN_WORDS = 50
#: Percentage of words inside repeated 3-word windows above which a text fails.
MAX_REPEAT_PERCENT = 50
#: Lengths of the n-grams that are measured.
GRAM_SIZES = (5, 6, 7, 8, 9, 10)
#: Share of a text's characters that may lie in later occurrences of its n-grams of one length, or of its lines.
#: A short text with one line repeated stays below it; removing such a line is the job of line deduplication.
MAX_COVERAGE = 0.30

SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, gram_coverage double, line_coverage double, kept boolean"

_SYMBOL = ta.byte_table([(ord(c), ord(c)) for c in "#*$%&|<>"])


def _signals(column: pa.Array) -> dict[str, np.ndarray]:
    w = ta.words(column)
    lead = (w.data & 0xC0) != 0x80
    chars = np.zeros(len(w.data) + 1, np.int64)
    np.cumsum(lead & ta.SPACED[w.data], out=chars[1:])
    word_chars = np.diff(chars[w.offsets])
    size = np.maximum(word_chars, 1)

    breaks = w.data == 0x0A
    begin, end = ta.edges(~breaks, w.offsets)
    length = chars[end] - chars[begin]
    begin, end, length = begin[length > 0], end[length > 0], length[length > 0]
    lines = np.searchsorted(begin, w.offsets)
    doc = np.repeat(np.arange(len(column)), np.diff(lines)).astype(np.uint64)
    _, later = ta.repeated(ta.mix(w.hasher.ranges(begin, end) + ta.mix(doc)))
    n_dup_lines = ta.per_text(later, lines)
    line_coverage = ta.per_text(later * length, lines) / size

    salt, room, letters = ta.mix(w.doc.astype(np.uint64)), w.room(), chars[w.end] - chars[w.start]
    at, n_repeat_words, gram_coverage = np.flatnonzero(room >= 3), None, np.zeros(len(column))
    for n in (3, *GRAM_SIZES):
        # A longer n-gram can only repeat where the shorter one at the same place does.
        at = at[room[at] >= n]
        often, later = ta.repeated(ta.mix(ta.grams(w.hashes, n, at) + salt[at]))
        if n == 3:
            n_repeat_words = ta.per_text(ta.covered(len(room), at[often], n), w.first)
        else:
            share = ta.per_text(ta.covered(len(room), at[later], n) * letters, w.first) / size
            gram_coverage = np.maximum(gram_coverage, share)
        at = at[often]
    n_words = w.counts
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": ta.per_text(_SYMBOL[w.data], w.offsets),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
        "gram_coverage": gram_coverage,
        "line_coverage": line_coverage,
        "kept": ~(failed | (np.maximum(gram_coverage, line_coverage) > MAX_COVERAGE)),
    }


def repetition_signals(docs: DataFrame, columns: list[str] | None = None, text: str = "text") -> DataFrame:
    """Each document's ``columns`` (all by default) with its repetition signals and the verdict ``kept``.

    Words are runs of characters other than ASCII white space.  A null or
    empty text has no words and is not kept.  Repeated rows are judged alike.
    A signal replaces an input column of the same name.
    """
    return ta.with_text_results(docs, columns, SIGNALS, lambda: lambda batch, at: _signals(batch.column(at)), text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition signals and verdict of every document."""
    return repetition_signals(read_table(spark, data_dir, "documents"), ["doc_id"])
