"""A double-array trie over sequences of words, matched at all positions of a text at once.

A word is a 64-bit hash.  The trie gives the words it knows small codes and
spells each code in digits, so that no state has more than ``FAN`` children.
``base`` and ``check`` hold the transitions: from state ``s``, digit ``d``
leads to ``t = base[s] + d`` if ``check[t] == s``.
"""

from __future__ import annotations

import numpy as np

_DIGIT_BITS = 10
FAN = 1 << _DIGIT_BITS
#: States with at least so many children look for room one by one, the others all at once.
_WIDE = 8
#: Stretches of the arrays, and places in each, where they look.
_STRETCHES, _TRIES = 2, 512


class WordTrie:
    """The trie of some phrases: rows of word hashes, filled up with zeros at the end."""

    def __init__(self, phrases: np.ndarray) -> None:
        known, code, uses = np.unique(phrases, return_inverse=True, return_counts=True)
        # Words of many phrases get the small codes, which keeps the children of a state close together.
        rank = np.empty(len(known), np.int64)
        rank[np.lexsort((-uses, known == 0))] = np.arange(len(known))
        codes = np.where(phrases == 0, -1, rank[code.reshape(phrases.shape)])
        self.words, self.codes = known[known != 0], rank[known != 0].astype(np.int32)
        digits = max(1, -(-int(len(known)).bit_length() // _DIGIT_BITS))
        self.shifts = [_DIGIT_BITS * i for i in reversed(range(digits))]
        self.base = np.zeros(2 * FAN, np.int32)
        self.check = np.full(2 * FAN, -1, np.int32)
        self.check[0] = 0
        self._end = 1
        self._random = np.random.default_rng(1)
        #: The state that each phrase ends in.
        self.ends = np.zeros(len(phrases), np.int64)
        for column in codes.T:
            live = np.flatnonzero(column >= 0)
            for shift in self.shifts:
                self.ends[live] = self._grow(self.ends[live], column[live] >> shift & (FAN - 1))

    def _grow(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Add a child for each state and digit; returns the children's states."""
        edge, inverse = np.unique(state * FAN + digit, return_inverse=True)
        parent, digit = edge // FAN, edge % FAN
        heads, first = np.unique(parent, return_index=True)
        size = np.diff(np.append(first, len(edge)))
        self._extend(int((self.check >= 0).sum()) + len(edge) * 5 // 4 + 2 * FAN)
        base = np.zeros(len(heads), np.int64)
        wide = np.flatnonzero(size >= _WIDE)
        for i in wide[np.argsort(-size[wide], kind="stable")]:
            children = digit[first[i] : first[i] + size[i]]
            base[i] = self._first_fit(children)
            self.check[base[i] + children] = heads[i]
            self._end = max(self._end, int(base[i]) + FAN)
        left = np.flatnonzero(size < _WIDE)
        while len(left):
            left = self._scatter(left, base, heads, digit, first, size)
        self.base[heads] = base
        return (np.repeat(base, size) + digit)[inverse]

    def _extend(self, size: int) -> None:
        """Make the arrays at least ``size`` long."""
        more = size - len(self.check)
        if more > 0:
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def _first_fit(self, digits: np.ndarray) -> int:
        """A base whose slots for the digits are all free: in one of some stretches of the arrays, or behind all others."""
        for start in self._random.integers(1, max(2, self._end - _TRIES), _STRETCHES):
            fits = np.arange(start, min(start + _TRIES, len(self.check) - FAN))
            for digit in digits:
                fits = fits[self.check[fits + digit] < 0]
                if not len(fits):
                    break
            else:
                return int(fits[0])
        self._extend(self._end + 2 * FAN)
        return self._end

    def _scatter(self, left: np.ndarray, base: np.ndarray, heads: np.ndarray, digit: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Try a random base for each family; returns those that found no room."""
        n = size[left]
        tried = self._random.integers(1, len(self.check) - FAN, len(left))
        owner = np.repeat(np.arange(len(left)), n)
        slot = np.repeat(tried, n) + digit[np.repeat(first[left] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        taken = self.check[slot] >= 0
        order = np.argsort(slot, kind="stable")
        taken[order[1:]] |= slot[order[1:]] == slot[order[:-1]]
        fits = np.bincount(owner, taken, len(left)) == 0
        base[left[fits]] = tried[fits]
        put = fits[owner]
        self.check[slot[put]] = heads[left][owner[put]]
        self._end = max(self._end, int(slot[put].max(initial=0)) + 1)
        if fits.sum() * 8 < len(left):
            self._extend(len(self.check) * 9 // 8)
        return left[~fits]

    def count(self, text: np.ndarray, words: int, counts: np.ndarray, starts: np.ndarray | None = None, times: np.ndarray | None = None) -> None:
        """Add to ``counts`` how often each state is reached by up to ``words`` words from any position of the text.

        With ``starts``, only these positions count, each so many ``times``.
        """
        near = np.minimum(np.searchsorted(self.words, text), len(self.words) - 1)
        code = np.where(self.words[near] == text, self.codes[near], -1)
        code = np.append(code, np.full(words, -1, code.dtype))
        at = np.arange(len(text)) if starts is None else starts
        weight = np.ones(len(at), np.int64) if times is None else times
        state = np.zeros(len(at), np.int32)
        for step in range(words):
            here = code[at + step]
            known = here >= 0
            at, state, here, weight = at[known], state[known], here[known], weight[known]
            for shift in self.shifts:
                child = self.base[state] + (here >> shift & (FAN - 1))
                found = self.check[child] == state
                at, state, here, weight = at[found], child[found], here[found], weight[found]
            counts += np.bincount(state, weight, len(counts)).astype(np.int64)
