"""The results of the corpus jobs, with all their columns, against plain Python over the table of odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kvspark.llm import archives, decontaminate, packing, quality, secrets, substrings

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(df, *columns):
    rows = df.select(*columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_passages(spark, odd_dir, texts):
    items, sizes = defaultdict(set), set()
    for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect():
        words = ALPHANUMERIC.findall((r.text or "").translate(CAPITALS))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            items[tuple(words[i : i + n])].add(str(r.item_id))
            sizes.add(n)
    expected = {}
    for doc, text in texts.items():
        words = ALPHANUMERIC.findall(text.translate(CAPITALS))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (window := tuple(words[i : i + n])) in items:
                    hit.update(range(i, i + n))
                    found |= items[window]
        expected[doc] = (len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words))
    got = decontaminate.document_contamination(spark, odd_dir)
    assert _rows(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert any(row[4] for row in expected.values())


def test_repeated_passages(spark, odd_dir, texts):
    words = {doc: SPACED.findall(text) for doc, text in texts.items()}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i : i + 13]), doc)
    expected = {}
    for doc, own in words.items():
        gone = {i + k for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < doc for k in range(13)}
        expected[doc] = (len(own), len(gone), _sha(" ".join(w for i, w in enumerate(own) if i not in gone)))
    assert _rows(substrings.document_passages(spark, odd_dir), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_quality_signals(spark, odd_dir, texts):
    expected = {}
    for doc, text in texts.items():
        words = SPACED.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
    got = _rows(quality.document_quality(spark, odd_dir), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {doc: row[:-1] for doc, row in got.items()} == expected
    assert not any(row[-1] for row in got.values() if row[-2])


def test_secret_digests(spark, odd_dir, texts):
    kinds = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    expected = {}
    for doc, text in texts.items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, regex, group, least) in enumerate(kinds) for m in re.finditer(regex, text) if len(m[group]) >= least]
        counts = Counter(order for _, order, _ in spans)
        expected[doc] = (counts[0], counts[1], counts[2], _sha(",".join(span for *_, span in sorted(spans))))
    assert _rows(secrets.document_secrets(spark, odd_dir), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_packed_pieces(spark, odd_dir, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.document_packing(spark, odd_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    total = 0
    for doc, rows in pieces.items():
        ids = np.array([*library.encode(texts[doc], add_special_tokens=False).ids, 0], "<u4")
        rows.sort(key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(math.ceil(len(ids) / 2048)))
        assert [r.length for r in rows[1:]] == [2048] * (len(rows) - 1)
        assert [r.start for r in rows] == [sum(x.length for x in rows[:i]) for i in range(len(rows))]
        assert sum(r.length for r in rows) == len(ids)
        assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in rows]
        total += len(ids)
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048
    assert len(sequences) <= math.ceil(total / 2048) * 1.01 + 1


def test_archived_pages(spark, odd_dir):
    payloads = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    latest = {}
    for page in sorted(payloads):
        latest[payloads[page]] = page
    expected = {}
    for page, data in payloads.items():
        revisit = len(data) >= 1000 and latest[data] != page
        expected[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", latest[data] if revisit else None)
    assert _rows(archives.page_archive_records(spark, odd_dir), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected
