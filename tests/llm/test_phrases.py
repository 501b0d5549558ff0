"""Set phrases against a count in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from kvspark.llm import phrases
from kvspark.llm.phrases import set_phrases
from kvspark.llm.wordtrie import WordTrie
from kvspark.workspace import stage

SCHEMA = "doc_id long, text string, lang string, n long, word string"


def expected(rows, least, top):
    words, found = Counter(), defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            found[lang].update(tuple(piece[i : i + k]) for k in (1, 2, 3) for i in range(len(piece) - k + 1))
    result = set()
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * often[q]}
        ranked = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return result


def _texts():
    draw = random.Random(4)
    vocabulary = ["the", "The", "harbour", "of", "old", "été", "港", "a b", "x" * 300, "tide"]
    rows = []
    for i in range(300):
        words = [draw.choice(vocabulary) for _ in range(draw.randrange(40))]
        rows.append((i, "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for w in words), draw.choice(["en", "fr", None]), 1, "x"))
    rows += [(1000, None, "en", None, None), (1001, "", "de", 2, ""), (1002, " \t ", None, 2, "")]
    rows += [(2000, "la la la la la la la la la la la la", "es", 0, None)] * 2
    return rows + [(3000, "deep blue sea " * 30_000, "sea", 0, None)]


def test_phrases_match_a_plain_count(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {tuple(r) for r in set_phrases(docs).collect()} == expected(rows, 10, 2000)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 300)
    found = [tuple(r) for r in set_phrases(docs, min_count=3, top=25).collect()]
    assert set(found) == expected(rows, 3, 25) and len(found) == len(set(found))


def test_texts_are_read_equally_often_for_any_number_of_tries(spark, monkeypatch):
    docs = spark.createDataFrame(_texts(), SCHEMA).repartition(3)
    staged = []
    monkeypatch.setattr(phrases, "stage", lambda df, name: staged.append(name) or stage(df, name))
    few = {tuple(r) for r in set_phrases(docs).collect()}
    steps = len(staged)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 20)
    assert {tuple(r) for r in set_phrases(docs).collect()} == few
    assert len(staged) == 2 * steps


def test_tasks_hold_few_texts_and_no_table_of_phrases(spark, monkeypatch, capsys):
    sizes, plans = [], []
    runs_of, screen = phrases._runs, phrases._screen

    def runs(docs, frequent):
        sizes.append(int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")))
        return runs_of(docs, frequent)

    def screened(*args):
        found = screen(*args)
        found.explain()
        plans.append(capsys.readouterr().out)
        return found

    monkeypatch.setattr(phrases, "_runs", runs)
    monkeypatch.setattr(phrases, "_screen", screened)
    set_phrases(spark.createDataFrame(_texts(), SCHEMA))
    assert sizes and max(sizes) <= 4 << 20
    assert len(plans) == 2 and not any("Aggregate" in plan.partition("Exchange")[2] for plan in plans)


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([(1, None, None, 1, "x"), (2, "one two", "en", 1, "x")], SCHEMA)
    assert set_phrases(docs).collect() == [] == set_phrases(docs.limit(0)).collect()


def test_trie_counts_all_positions():
    draw = np.random.default_rng(3)
    words = draw.integers(1, 1 << 63, 3000, dtype=np.uint64)
    some = words[np.minimum(draw.zipf(1.3, (6000, 3)) - 1, 2999)]
    some[draw.random(6000) < 0.5, 2] = 0
    some = np.unique(some, axis=0)
    trie = WordTrie(some)
    text = np.append(words[np.minimum(draw.zipf(1.3, 20_000) - 1, 2999)], np.zeros(3, np.uint64))
    text[draw.random(len(text)) < 0.05] = 0
    counts = np.zeros(len(trie.check), np.int64)
    trie.count(text, 3, counts)
    plain = text.tolist()
    seen = Counter((*plain[i : i + 2], 0) for i in range(len(plain) - 1)) + Counter(tuple(plain[i : i + 3]) for i in range(len(plain) - 2) if plain[i + 2])
    assert [int(counts[end]) for end in trie.ends] == [seen[tuple(p)] for p in some.tolist()]
