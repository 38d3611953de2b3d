"""An FM-index of words that finds those one letter away.

The index holds the words one after another, each followed by a delimiter, in the
order of their suffixes. A pattern is matched from its end: all words that go on alike
form one interval of ranks, and one more letter to the left narrows it. An index of the
reversed words extends matches to the right in the same way, so that together they can
start from either half of a word.
"""

from __future__ import annotations

import numpy as np

# Intervals up to this many ranks are read letter by letter; in wider ones every letter is tried.
READ_RANKS = 32


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start of every rotation of the text in sorted order; the width compared doubles until none are equal."""
    ranks, width, size = codes, 1, len(codes)
    while True:
        keys = ranks * (size + 1) + np.roll(ranks, -width)
        order = np.argsort(keys)
        places = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        if places[-1] == size - 1:
            return order
        ranks = np.empty(size, np.int64)
        ranks[order] = places
        width *= 2


class WordIndex:
    """Searches distinct words, given in code-point order."""

    def __init__(self, words: list[str]):
        self.words = words
        points = _points("".join(w + "\0" for w in words))
        self.letters, codes = np.unique(points, return_inverse=True)
        self.size = len(codes)
        self.before = codes[_suffix_order(codes) - 1]
        # Ranks grouped by the letter before them: a place in this list is also the rank after adding that letter.
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def _extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the same matches with one more letter to their left."""
        return np.searchsorted(self.steps, codes * self.size + low), np.searchsorted(self.steps, codes * self.size + high)

    def _codes(self, text: str) -> np.ndarray:
        """Codes of a text's letters; letters that no word has get a code of their own, which matches nothing."""
        points = _points(text)
        codes = np.searchsorted(self.letters, points).clip(max=len(self.letters) - 1)
        return np.where(self.letters[codes] == points, codes, len(self.letters))

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which interval can be extended by which letter, as two columns; wide ones list every letter."""
        width, kinds = high - low, len(self.letters)
        narrow, wide = np.flatnonzero(width <= READ_RANKS), np.flatnonzero(width > READ_RANKS)
        lengths = width[narrow]
        ranks = np.repeat(low[narrow] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        found = np.unique(np.repeat(narrow, lengths) * kinds + self.before[ranks])
        found = np.concatenate([found, (wide[:, None] * kinds + np.arange(kinds)).ravel()])
        found = found[found % kinds > 0]
        return found // kinds, found % kinds

    def one_letter_away(self, patterns: list[str], exact: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (pattern, word), as places in both lists, that differ by one letter left of an equal end.

        The last ``exact`` letters of a pattern must match; among the others exactly one
        is inserted, deleted or replaced. Each such word is found once. ``own`` says
        which patterns are themselves in the index.
        """
        codes = np.concatenate([[0], self._codes("".join(patterns))])  # a pattern's letter at i has place i + 1
        lengths = np.array([len(p) for p in patterns], np.int64)
        last = np.cumsum(lengths)
        first, stop = last - lengths, last - exact
        query, at = np.arange(len(patterns)), last.copy()
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.words))
        changed, equal = [], []
        while len(query):
            # A pattern that meets no word but itself has nothing near on this side.
            going = high - low > own[query]
            query, at, low, high = query[going], at[going], low[going], high[going]
            free = at <= stop[query]
            if free.any():
                changed.append(self._changes(codes, first, query[free], at[free], low[free], high[free]))
            left = at > first[query]
            query, at, low, high = query[left], at[left], low[left], high[left]
            low, high = self._extend(codes[at], low, high)
            at = at - 1
        if not changed:
            return query, query
        query, at, low, high = (np.concatenate(columns) for columns in zip(*changed, strict=True))
        while len(query):
            done = at == first[query]
            start, end = self._extend(np.zeros(done.sum(), np.int64), low[done], high[done])
            equal.append((query[done][end > start], start[end > start]))
            query, at, low, high = query[~done], at[~done], low[~done], high[~done]
            low, high = self._extend(codes[at], low, high)
            going = high > low
            query, at, low, high = query[going], at[going] - 1, low[going], high[going]
        found, word = (np.concatenate(columns) for columns in zip(*equal, strict=True))
        return found, word

    def _changes(self, codes, first, query, at, low, high) -> tuple[np.ndarray, ...]:
        """The matches after one change right here: query, place, low and high of each.

        A letter inserted into or deleted from a run of equal ones counts at the run's left end only.
        """
        more = at > first[query]
        here = np.where(more, codes[at], 0)
        following = np.where(at - 1 > first[query], codes[np.maximum(at - 1, 0)], 0)
        deleted = more & (following != here)
        state, letter = self._letters_before(low, high)
        other = letter != here[state]
        state, letter = state[other], letter[other]
        start, end = self._extend(letter, low[state], high[state])
        state, start, end = state[end > start], start[end > start], end[end > start]
        replaced = more[state]
        return (
            np.concatenate([query[deleted], query[state], query[state][replaced]]),
            np.concatenate([at[deleted] - 1, at[state], at[state][replaced] - 1]),
            np.concatenate([low[deleted], start, start[replaced]]),
            np.concatenate([high[deleted], end, end[replaced]]),
        )
