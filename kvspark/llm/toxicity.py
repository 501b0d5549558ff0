"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads windows of words.  A word enters by an embedding of its own,
if it is in the vocabulary, and by the mean embedding of its character
trigrams, so unknown spellings have an input too.  Two gated recurrent
layers read each window in both directions, attention weighs their states,
and the most toxic of all overlapping windows gives a text its score.

Training uses a bounded sample of labelled texts and numpy alone.  A label
holds for a whole text, so each pass trains on the window of each text that
looks most toxic so far.  Scoring runs over all windows of all texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvspark.llm import textarrays as ta
from kvspark.workspace import read_table

WINDOW, STEP = 32, 16
STATE, INPUT = 8, 8
#: Character trigrams are hashed to this many embeddings.
TRIGRAMS = 4096
#: The labelled texts of either label that are used for training, at most.
SAMPLE_TEXTS = 1500
#: Words known to the network, at most.
VOCABULARY = 20_000
PASSES, BATCH, RATE = 9, 128, 0.01
WINDOWS_AT_ONCE = 2048
#: One row in so many is held out, by a checksum of its id.
FOLDS = 5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Spellings:
    """The character trigrams of some distinct words, as numbers of their embeddings, and each word's first one."""

    trigrams: np.ndarray
    first: np.ndarray

    @property
    def word(self) -> np.ndarray:
        """The word number of each trigram."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def take(self, words: np.ndarray) -> Spellings:
        size = np.diff(self.first)[words]
        first = np.concatenate([[0], np.cumsum(size)])
        return Spellings(self.trigrams[np.arange(first[-1]) + np.repeat(self.first[words] - first[:-1], size)], first)

    def means(self, table: np.ndarray) -> np.ndarray:
        """The mean embedding of each word's trigrams."""
        word, n = self.word, len(self.first) - 1
        sums = [np.bincount(word, column[self.trigrams], n) for column in table.T]
        return (np.column_stack(sums) / np.diff(self.first)[:, None]).astype(table.dtype)

    def spread(self, slopes: np.ndarray) -> np.ndarray:
        """The slopes of the trigram embeddings, from those of the words' means."""
        word, shares = self.word, slopes / np.diff(self.first)[:, None]
        return np.column_stack([np.bincount(self.trigrams, column[word], TRIGRAMS) for column in shares.T]).astype(np.float32)


def _spellings(w: ta.Words, words: np.ndarray) -> Spellings:
    """One trigram around every byte of the ``words``; beyond either end of a word there are zeros."""
    start, size = w.start[words], w.end[words] - w.start[words]
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(first[-1]) + np.repeat(start - first[:-1], size)
    before, here, after = w.data[at - 1].astype(np.uint64), w.data[at].astype(np.uint64), w.data[np.minimum(at + 1, len(w.data) - 1)].astype(np.uint64)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    trigrams = ta.mix(before << np.uint64(16) | here << np.uint64(8) | after) % np.uint64(TRIGRAMS)
    return Spellings(trigrams.astype(np.int32), first)


def _read_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Spellings, np.ndarray]:
    """Hash and spelling number of all words, the spellings, and each text's first word, read in chunks of bounded size."""
    hashes, spelled, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    trigrams, sizes, known = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
    for part in ta.text_chunks([pa.RecordBatch.from_arrays([column], ["text"])]):
        w = ta.words(part.column(0), ta.ALPHANUMERIC, lower=True)
        hashes.append(w.hashes)
        counts.append(w.counts)
        _, distinct, of = np.unique(w.hashes, return_index=True, return_inverse=True)
        if len(distinct):
            new = _spellings(w, distinct)
            spelled.append(of + known)
            trigrams.append(new.trigrams)
            sizes.append(np.diff(new.first))
            known += len(distinct)
    spellings = Spellings(np.concatenate(trigrams), np.cumsum(np.concatenate(sizes)))
    return np.concatenate(hashes), np.concatenate(spelled), spellings, np.cumsum(np.concatenate(counts))


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of all overlapping windows."""
    size = np.diff(first)
    n = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STEP)), 0)
    doc = np.repeat(np.arange(len(size)), n)
    start = first[doc] + STEP * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    return start, np.minimum(WINDOW, first[doc + 1] - start), doc


@dataclass
class Network:
    """The weights, and the vocabulary as sorted word hashes."""

    vocabulary: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, vocabulary: np.ndarray, evidence: np.ndarray) -> Network:
        """A network before training; ``evidence`` is each word's log odds and starts its embedding."""
        rng = np.random.default_rng(7)
        draw = lambda *shape, scale=0.1: rng.normal(0, scale, shape).astype(np.float32)
        weights = {"word": draw(len(vocabulary) + 1, INPUT), "trigram": draw(TRIGRAMS, INPUT, scale=0.01)}
        weights["word"][:-1, 0] = evidence
        weights["word"][-1] = 0
        for side in "fb":
            weights |= {f"x{side}": draw(INPUT, 3 * STATE, scale=0.4), f"u{side}": draw(STATE, 3 * STATE, scale=0.3), f"c{side}": np.zeros(3 * STATE, np.float32)}
        return cls(vocabulary, weights | {"attend": draw(2 * STATE), "out": draw(2 * STATE, scale=0.5), "bias": np.zeros(1, np.float32)})

    def inputs(self, hashes: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """The numbers of each word's embedding and spelling."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[at] == hashes if len(self.vocabulary) else np.zeros(len(at), bool)
        return np.column_stack([np.where(known, at, len(self.vocabulary)).astype(np.int32), spelled.astype(np.int32)])

    def forward(self, x: dict[str, np.ndarray], length: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log odds of windows; ``x`` has for each direction what the words add to the gates, by step."""
        p, n, steps = self.weights, len(length), int(length.max())
        states = np.zeros((steps, n, 2 * STATE), np.float32)
        inside = np.arange(steps)[:, None] < length
        for side, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            h, u, part = np.zeros((n, STATE), np.float32), p[f"u{side}"], slice(0, STATE) if side == "f" else slice(STATE, None)
            for t in order:
                hu, xt = h @ u, x[side](t)
                gates = 1 / (1 + np.exp(-(xt[:, : 2 * STATE] + hu[:, : 2 * STATE])))
                z, r = gates[:, :STATE], gates[:, STATE:]
                new = np.tanh(xt[:, 2 * STATE :] + r * hu[:, 2 * STATE :])
                if trace is not None:
                    trace[side, t] = (h, z, r, new, hu[:, 2 * STATE :])
                h = np.where(inside[t][:, None], new + z * (h - new), h)
                states[t, :, part] = h
        score = np.where(inside, states @ p["attend"], -np.inf)
        weight = np.exp(score - score.max(0))
        weight /= weight.sum(0)
        worth = states @ p["out"]
        if trace is not None:
            trace |= {"states": states, "weight": weight, "worth": worth, "inside": inside}
        return (weight * worth).sum(0) + p["bias"][0]

    def gradients(self, ids: np.ndarray, spellings: Spellings, length: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss over windows of word numbers ``ids``, by step, window and kind."""
        p, trace = self.weights, {}
        steps = int(length.max())
        ids = ids[:steps]
        used, spelled = np.unique(ids[..., 1].ravel(), return_inverse=True)
        spellings = spellings.take(used)
        embedded = p["word"][ids[..., 0]] + spellings.means(p["trigram"])[spelled].reshape(*ids.shape[:2], INPUT)
        added = {s: embedded @ p[f"x{s}"] + p[f"c{s}"] for s in "fb"}
        logit = self.forward({s: added[s].__getitem__ for s in "fb"}, length, trace)
        states, weight, worth, inside = (trace[k] for k in ("states", "weight", "worth", "inside"))
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        d_worth = weight * error
        d_score = weight * (worth - (weight * worth).sum(0)) * error
        grads = {"bias": error.sum(keepdims=True), "out": np.einsum("tn,tnk->k", d_worth, states), "attend": np.einsum("tn,tnk->k", d_score, states)}
        d_states = d_worth[..., None] * p["out"] + d_score[..., None] * p["attend"]
        d_embedded = np.zeros_like(embedded)
        for side, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
            u, part = p[f"u{side}"], slice(0, STATE) if side == "f" else slice(STATE, None)
            d_u, d_x, d_h = np.zeros_like(u), np.zeros((steps, len(label), 3 * STATE), np.float32), np.zeros((len(label), STATE), np.float32)
            for t in order:
                h, z, r, new, hn = trace[side, t]
                d_h = d_h + d_states[t, :, part]
                live = d_h * inside[t][:, None]
                d_new = live * (1 - z) * (1 - new * new)
                d_x[t] = np.concatenate([live * (h - new) * z * (1 - z), d_new * hn * r * (1 - r), d_new], 1)
                d_hu = np.concatenate([d_x[t, :, : 2 * STATE], d_new * r], 1)
                d_u += h.T @ d_hu
                d_h = d_h - live + live * z + d_hu @ u.T
            grads |= {f"u{side}": d_u, f"x{side}": np.einsum("tni,tnk->ik", embedded, d_x), f"c{side}": d_x.sum((0, 1))}
            d_embedded += d_x @ p[f"x{side}"].T
        grads["word"], slopes = np.zeros_like(p["word"]), np.zeros((len(used), INPUT), np.float32)
        np.add.at(grads["word"], ids[..., 0].ravel(), d_embedded.reshape(-1, INPUT))
        np.add.at(slopes, spelled, d_embedded.reshape(-1, INPUT))
        grads["word"][-1] = 0
        return grads | {"trigram": spellings.spread(slopes)}

    def window_scores(self, ids: np.ndarray, spellings: Spellings, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Log odds of windows over word numbers ``ids``; the windows are in the order of their starts."""
        p = self.weights
        means = spellings.means(p["trigram"])
        tables = {s: [p["word"] @ p[f"x{s}"], means @ p[f"x{s}"]] for s in "fb"}
        scores = np.zeros(len(start), np.float32)
        for at in range(0, len(start), WINDOWS_AT_ONCE):
            some = slice(at, at + WINDOWS_AT_ONCE)
            here = ids[start[at] : start[some][-1] + WINDOW]
            added = {s: a[here[:, 0]] + b[here[:, 1]] + p[f"c{s}"] for s, (a, b) in tables.items()}
            step = lambda s, added=added, begin=start[some] - start[at]: lambda t: added[s][np.minimum(begin + t, len(added[s]) - 1)]
            scores[some] = self.forward({"f": step("f"), "b": step("b")}, length[some])
        return scores


def _best(scores: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The window with the highest score of each text that has one."""
    order = np.lexsort((-scores, doc))
    return order[np.flatnonzero(np.append(True, doc[order][1:] != doc[order][:-1]))] if len(doc) else order


def train(texts: list[str | None], labels: list[int]) -> Network:
    """Fit a network to labelled texts.  Without texts of both labels it gives all windows one score below a half."""
    (hashes, spelled, spellings, first_word), label = _read_words(pa.array(texts, pa.large_string())), np.array(labels, np.float32)
    pairs = np.unique(np.column_stack([hashes, np.repeat(np.arange(len(label)), np.diff(first_word)).astype(np.uint64)]), axis=0)
    vocabulary, of = np.unique(pairs[:, 0], return_inverse=True)
    toxic = np.bincount(of, label[pairs[:, 1].astype(np.int64)], len(vocabulary)) if len(of) else np.zeros(0)
    every = np.bincount(of, minlength=len(vocabulary)) if len(of) else np.zeros(0)
    chosen = np.sort(np.argsort(-every, kind="stable")[:VOCABULARY])
    chosen = chosen[every[chosen] >= 2]
    vocabulary, toxic, every = vocabulary[chosen], toxic[chosen], every[chosen]
    share = max(label.sum(), 1) / max(len(label) - label.sum(), 1)
    evidence = np.log((toxic + 0.5) / (every - toxic + 0.5) / share)
    network = Network.new(vocabulary, (np.clip(evidence, -4, 4) / 2).astype(np.float32))
    if len(set(labels)) < 2 or not len(hashes):
        network.weights |= {"out": np.zeros_like(network.weights["out"]), "bias": np.full(1, -3, np.float32)}
        return network

    ids, rng = network.inputs(hashes, spelled), np.random.default_rng(11)
    start, length, doc = _windows(first_word)
    strength = np.append(np.where(evidence > 1, evidence, 0), 0)[ids[:, 0]]
    total = np.concatenate([[0], np.cumsum(strength)])
    scores = total[start + length] - total[start]
    first, second = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    turn = 0
    for round_ in range(PASSES):
        if round_ in (PASSES // 3, 2 * PASSES // 3):
            scores = network.window_scores(ids, spellings, start, length)
        best = _best(scores, doc)
        others = rng.integers(0, len(start), len(best))
        picked = np.concatenate([best, others[label[doc[others]] == 0]])
        rng.shuffle(picked)
        for at in range(0, len(picked), BATCH):
            of = picked[at : at + BATCH]
            steps = np.minimum(start[of] + np.arange(WINDOW)[:, None], len(ids) - 1)
            turn += 1
            for k, g in network.gradients(ids[steps], spellings, length[of], label[doc[of]]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                network.weights[k] -= RATE * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-6)
    return network


def score_toxicity(docs: DataFrame, network: Network, columns: list[str] | None = None, text: str = "text") -> DataFrame:
    """The documents with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5 on.

    The score is that of the most toxic window.  A text without words scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batch: pa.RecordBatch, at: str) -> dict:
        hashes, spelled, spellings, first = _read_words(batch.column(at))
        start, length, doc = _windows(first)
        best = np.full(batch.num_rows, -np.inf)
        np.maximum.at(best, doc, shared.value.window_scores(shared.value.inputs(hashes, spelled), spellings, start, length))
        score = np.where(np.isfinite(best), _sigmoid(best), 0.0)
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return ta.with_text_results(docs, columns, "score double, predicted int", lambda: score, text)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row's label is kept from training."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on at most ``SAMPLE_TEXTS`` texts of either label, none of them held out; repeated texts count once."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    some = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS) for label in (0, 1)]
    rows = docs.join(F.broadcast(some[0].union(some[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    rows = sorted({(r.text or "", r.toxic): r.doc_id for r in rows}.items(), key=lambda x: (x[1], x[0]))
    return train([text for (text, _), _ in rows], [label for (_, label), _ in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network trained on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    network = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, network, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")
