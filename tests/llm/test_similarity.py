"""Components of documents made of shared paragraphs, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from kvspark.llm import similarity


def _components(texts):
    """Component and set size of every text, by comparing every pair."""
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in texts}
    name = {i: i for i in sets}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((root(a), root(b)))
                name[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("paragraphs", [8, 60])
def test_shared_paragraphs_keep_exact_components(spark, monkeypatch, paragraphs):
    monkeypatch.setattr(similarity, "BLOCK_CLASSES", 7)
    rng = random.Random(paragraphs)
    pool = [" ".join(f"w{rng.randrange(900)}" for _ in range(20)) for _ in range(paragraphs)]
    texts = [(i, "\n".join(rng.sample(pool, 5))) for i in range(160)]
    for i, text in texts[:60]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append((200 + i, " ".join(words)))
    texts += [(300, None), (301, ""), (302, "a b"), (303, "A b"), (304, texts[5][1])]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert got == _components(texts)
