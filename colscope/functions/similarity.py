"""Ratcliff/Obershelp similarity against term lists, with exact pruning.

``score(v, t) = 2M / (len v + len t)`` where ``M`` counts the characters of
the matching blocks found by taking the longest common substring (leftmost
in ``v``, then in ``t``) and recursing on the pieces to its left and right.
This is ``difflib.SequenceMatcher(None, v, t, autojunk=False).ratio()``; the
scorer compares integers (``8M > 3(lv + lt)`` for ``> 0.75``) so no float
rounding decides a match.

Scoring every value against every term would be a nested loop.  Two exact
bounds prune it without losing a match:

* length: ``M <= min(lv, lt)``, so only terms whose length lies within a
  factor 5/3 of the value's can pass - the terms are kept sorted by length
  and sliced with a binary search;
* character multiset: ``M`` is at most the size of the multiset
  intersection of the two strings.  Characters are folded into 64 buckets
  (folding only raises the intersection, so the bound stays valid) and the
  bound for all candidate terms is one vectorised ``numpy`` minimum-sum.

Only the survivors are scored exactly.  The scorer is used inside
Arrow-batched pandas UDFs over the *distinct* values, so every value is
scored once however many columns or cells hold it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from difflib import SequenceMatcher

import numpy as np

_BUCKETS = 64


def _profile(s: str) -> np.ndarray:
    """Character counts folded into ``_BUCKETS`` buckets by code point."""
    codes = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
    return np.bincount(codes % _BUCKETS, minlength=_BUCKETS).astype(np.int32)


def passes(m: int, la: int, lb: int, strict: bool) -> bool:
    """Whether ``2m / (la + lb)`` is above (``strict``) or at least 0.75."""
    lhs, rhs = 8 * m, 3 * (la + lb)
    return lhs > rhs if strict else lhs >= rhs


class TermIndex:
    """Lower-cased terms sorted by length, with character-bucket profiles."""

    def __init__(self, terms):
        lowered = sorted({t.lower() for t in terms if t}, key=lambda t: (len(t), t))
        self.terms = lowered
        self.lengths = [len(t) for t in lowered]
        self.length_array = np.asarray(self.lengths, dtype=np.int64)
        self.profiles = (np.stack([_profile(t) for t in lowered]) if lowered
                         else np.zeros((0, _BUCKETS), dtype=np.int32))
        self._matchers: dict[int, SequenceMatcher] = {}

    def __len__(self) -> int:
        return len(self.terms)

    def _exact(self, i: int, value: str) -> int:
        sm = self._matchers.get(i)
        if sm is None:
            sm = SequenceMatcher(None, autojunk=False)
            sm.set_seq2(self.terms[i])
            self._matchers[i] = sm
        sm.set_seq1(value)
        return sum(block.size for block in sm.get_matching_blocks())

    def matches(self, value: str, strict: bool, prof: np.ndarray | None = None) -> bool:
        """Whether the lower-cased ``value`` passes against any term.

        ``prof`` is the value's ``_profile`` when the caller already has it.
        """
        la = len(value)
        if la == 0 or not self.terms:
            return False
        # 8*min(la, lb) must exceed (or reach) 3*(la + lb).
        lo = (3 * la) // 5 + 1 if strict else -(-3 * la // 5)
        hi = -(-5 * la // 3) - 1 if strict else (5 * la) // 3
        start, stop = bisect_left(self.lengths, lo), bisect_right(self.lengths, hi)
        if start >= stop:
            return False
        if prof is None:
            prof = _profile(value)
        bound = np.minimum(self.profiles[start:stop], prof).sum(axis=1)
        lengths = self.length_array[start:stop]
        lhs, rhs = 8 * bound, 3 * (la + lengths)
        keep = np.nonzero(lhs > rhs if strict else lhs >= rhs)[0]
        for off in keep:
            i = start + int(off)
            if passes(self._exact(i, value), la, self.lengths[i], strict):
                return True
        return False


class LoweredValue:
    """A value lower-cased once, with its character profile made on demand,
    shared by every whole-value rule tried on it."""

    __slots__ = ("text", "_prof")

    def __init__(self, value: str):
        self.text = value.lower()
        self._prof = None

    @property
    def profile(self) -> np.ndarray:
        if self._prof is None:
            self._prof = _profile(self.text)
        return self._prof


def value_matches(index: TermIndex, value: "str | LoweredValue") -> bool:
    """Whole-value rule: the lower-cased value scores above 0.75."""
    if isinstance(value, LoweredValue):
        if not value.text:
            return False
        return index.matches(value.text, strict=True, prof=value.profile)
    return index.matches(value.lower(), strict=True)


def token_matches(index: TermIndex, value: str, upper_first: bool = False,
                  cache: dict | None = None) -> bool:
    """Token rule: some whitespace token scores at least 0.75."""
    text = value.upper() if upper_first else value
    for token in set(text.split()):
        low = token.lower()
        if cache is not None:
            hit = cache.get(low)
            if hit is None:
                hit = cache[low] = index.matches(low, strict=False)
        else:
            hit = index.matches(low, strict=False)
        if hit:
            return True
    return False
