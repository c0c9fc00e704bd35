"""Token-set similarity of station names, scored 0 to 100.

Both names are split on whitespace into token sets A and B (score 0 if either
is empty).  With tokens sorted by code point and joined by single spaces,
``t0`` is A∩B, ``t1`` is A∩B followed by A−B and ``t2`` is A∩B followed by
B−A.  ``ratio(x, y) = 200 * LCS(x, y) / (len(x) + len(y))`` with LCS the
longest common subsequence in code points, and the score is the largest of
``ratio(t0, t1)``, ``ratio(t0, t2)`` and ``ratio(t1, t2)``.  Case,
punctuation and Unicode form all count.

Only ``ratio(t1, t2)`` needs an LCS, because ``t0`` is a prefix of the other
two.  The LCS uses the bit-parallel method of Hyyrö (2004): one pass over the
second string with machine-word operations on Python integers.
"""

from __future__ import annotations

from dataclasses import dataclass


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(x: str, y: str) -> float:
    total = len(x) + len(y)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(x, y) / total


@dataclass(frozen=True)
class Tokens:
    """A name prepared for scoring: its token set."""

    name: str
    tokens: frozenset

    @staticmethod
    def of(name: str) -> "Tokens":
        return Tokens(name, frozenset(name.split()) if name is not None else frozenset())


def _joined(*groups) -> str:
    return " ".join(tok for group in groups for tok in group)


def token_set_score(a: Tokens, b: Tokens, floor: float = -1.0) -> float:
    """Token-set ratio of two prepared names.

    ``floor`` lets a caller skip the LCS when even its upper bound cannot
    exceed a score it already holds; the result is then a lower bound that
    is still at most ``floor``.
    """
    if not a.tokens or not b.tokens:
        return 0.0
    inter = sorted(a.tokens & b.tokens)
    t0 = _joined(inter)
    t1 = _joined(inter, sorted(a.tokens - b.tokens))
    t2 = _joined(inter, sorted(b.tokens - a.tokens))
    n0, n1, n2 = len(t0), len(t1), len(t2)
    best = 0.0
    if n0:
        best = max(200.0 * n0 / (n0 + n1), 200.0 * n0 / (n0 + n2))
    bound = 200.0 * min(n1, n2) / (n1 + n2)
    if bound <= max(best, floor):
        return best
    return max(best, 200.0 * lcs_length(t1, t2) / (n1 + n2))


def token_set_ratio(a: str, b: str) -> float:
    """Score two raw names from 0 to 100."""
    return token_set_score(Tokens.of(a), Tokens.of(b))
