"""Vector codes against a search through all entries, on made-up vectors."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from kvspark.llm.vectorcodes import PARTS, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, key long"


def expected(rows, entries=64):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    x = np.array([[math.floor(256 * float(np.float32(v))) for v in r[1]] for r in kept]).reshape(len(kept), PARTS, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for rounds_left in (2, 1, 0):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = apart.argmin(2)
        for part in range(PARTS if rounds_left else 0):
            for entry in set(code[:, part].tolist()):
                mine = x[code[:, part] == entry, part]
                books[part, entry] = [sum(c) // len(mine) for c in mine.T.tolist()]
    return [(r[0], "".join(f"{c:02x}" for c in one), int(e)) for r, one, e in zip(kept, code, apart.min(2).sum(1), strict=True)], books


@pytest.mark.parametrize("size", [16, 48])
def test_codes_match_a_full_search(spark, size):
    draw = np.random.default_rng(size)
    rows = [(i, [float(np.float32(v)) for v in draw.normal(0, 0.2, size)], i % 3, "x", 1) for i in range(400)]
    rows += [(500 + i, rows[0][1], None, None, None) for i in range(300)]
    rows += [(900, None, 1, "", 1), (901, [None] * size, 1, "", 1), (902, [math.nan] * size, 1, "", 1), (903, [0.0] * (size - 1) + [-math.inf], 1, "", 1)]
    rows += [rows[5], (None, rows[7][1], 2, "", 1), (904, [1000.0, -1000.0] * (size // 2), 2, "", 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(6))
    want, want_books = expected(rows)
    assert Counter((r.key, r.code, r.error) for r in codes.collect()) == Counter(want)
    assert (books == want_books).all()


def test_few_or_no_vectors(spark):
    rows = [(2, [0.5] * 16, 1, "", 1), (1, [-0.001] * 16, None, "", 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {(r.key, r.label, r.code, r.error) for r in codes.collect()} == {(1, None, "00" * 16, 0), (2, 1, "01" * 16, 0)}
    assert books.shape == (16, 2, 1) and books[0].tolist() == [[-1], [128]]
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", 1)], SCHEMA))
    assert codes.collect() == [] and books.size == 0


def test_vectors_without_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 16, 1, "", 1)], SCHEMA))
    with pytest.raises(Exception, match="equal lengths"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 16, 1, "", 1), (2, [1.0] * 15, 1, "", 1)], SCHEMA))[0].collect()
