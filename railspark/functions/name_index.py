"""An inverted index of catalogue names that finds exact best matches without scoring every pair.

Three parts of the token-set score are known or bounded without comparing two
names character by character:

- The tokens that both names have, found through the index of tokens, give the
  ratios of the common part exactly.
- A common subsequence is no longer than the characters that both names have.
- It breaks wherever a character is left out.  With L common characters,
  names of lengths a and b and at most t tokens, at least 3L - a - b - t + 1
  characters keep the one before them, so the index of character pairs bounds
  L from above.

Names are then scored in the order of their bounds, until no bound reaches the
last score that is kept.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from railspark.functions.similarity import Tokens, token_set_score

#: Characters are counted in this many classes; sharing a class only loosens a bound.
CLASSES = 64


def character_pairs(tokens: frozenset) -> Counter:
    """Every character of every token with the one before it (a space before the first)."""
    return Counter(before + c for token in tokens for before, c in zip(" " + token, token))


def character_classes(tokens: frozenset) -> np.ndarray:
    """Characters of the joined tokens, counted by class."""
    points = np.frombuffer(" ".join(tokens).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(points % CLASSES, minlength=CLASSES)


def joined_length(tokens: frozenset) -> int:
    return sum(map(len, tokens)) + max(0, len(tokens) - 1)


class NameIndex:
    """Catalogue entries ``(position, name)``, searchable for the ``k`` most similar names."""

    def __init__(self, entries: list[tuple[int, str]]):
        entries = sorted(entries, key=lambda e: e[0])
        self.positions = [position for position, _ in entries]
        self.names = [Tokens.of(name) for _, name in entries]
        self.lengths = np.array([joined_length(n.tokens) for n in self.names], np.int64)
        self.sizes = np.array([len(n.tokens) for n in self.names], np.int64)
        self.classes = np.array([character_classes(n.tokens) for n in self.names], np.uint16).reshape(-1, CLASSES)
        by_token, by_pair = defaultdict(list), defaultdict(list)
        for i, name in enumerate(self.names):
            for token in name.tokens:
                by_token[token].append(i)
            for pair, times in character_pairs(name.tokens).items():
                by_pair[pair].append((i, times))
        self.by_token = {token: np.array(found) for token, found in by_token.items()}
        self.by_pair = {pair: np.array(found).T for pair, found in by_pair.items()}
        self.scored = 0

    def bounds(self, name: Tokens) -> np.ndarray:
        """For every entry a score that the exact one never exceeds."""
        length, size = joined_length(name.tokens), len(name.tokens)
        common, shared, pairs = np.zeros((3, len(self.names)), np.int64)
        for token in name.tokens & self.by_token.keys():
            common[self.by_token[token]] += len(token) + 1
            shared[self.by_token[token]] += 1
        for pair, times in character_pairs(name.tokens).items():
            if pair in self.by_pair:
                found, theirs = self.by_pair[pair]
                pairs[found] += np.minimum(times, theirs)
        total = length + self.lengths
        characters = np.minimum(self.classes, character_classes(name.tokens)).sum(axis=1)
        longest = np.minimum(characters, (pairs + total + np.minimum(size, self.sizes) - 1) // 3)
        inner = np.maximum(common - 1, 0)
        ratios = 200.0 * inner / np.maximum(inner + np.minimum(length, self.lengths), 1)
        bound = np.maximum(ratios, 200.0 * longest / np.maximum(total, 1))
        return np.where((self.sizes > 0) & (size > 0), bound, 0.0)

    def top_k(self, name: str, k: int) -> list[tuple[int, str, float]]:
        """The ``k`` best entries: score descending, then position ascending."""
        own = Tokens.of(name)
        bounds = self.bounds(own)
        k = min(k, len(bounds))
        if not k:
            return []
        # The k highest bounds set a first limit; what stays below it needs no order.
        first = np.argpartition(-bounds, k - 1)[:k]
        limit = min(token_set_score(own, self.names[i]) for i in first)
        self.scored += k
        open_ = np.flatnonzero(bounds >= limit)
        best: list[tuple[float, int]] = []
        for i in open_[np.argsort(-bounds[open_], kind="stable")].tolist():
            if len(best) == k and (-bounds[i], i) > best[-1]:
                break
            self.scored += 1
            best.append((-token_set_score(own, self.names[i]), i))
            best.sort()
            del best[k:]
        return [(self.positions[i], self.names[i].name, -score) for score, i in best]
