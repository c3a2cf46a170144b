"""Static membership filter with 3-wise binary fuse addressing (Graf and Lemire, 2022).

About nine bits a key; a key that was put in is always found, any other one is
found by mistake once in 256.  The filter can't be changed after it is built,
which suits snapshots that never change.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """SplitMix64 finaliser of ``keys`` shifted by the seed."""
    h = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


@dataclass
class FuseFilter:
    seed: int
    segment: int  # cells per segment, a power of two
    cells: np.ndarray

    def _slots(self, mixed: np.ndarray) -> np.ndarray:
        """Three cells in neighbouring segments for every key."""
        span = np.uint64(len(self.cells) - 2 * self.segment)
        first = ((mixed >> np.uint64(32)) * span >> np.uint64(32)).astype(np.int64)
        inside = self.segment - 1
        low = mixed.astype(np.int64)
        return np.stack([first, first + self.segment ^ low >> 18 & inside,
                         first + 2 * self.segment ^ low & inside])

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        mixed = _mixed(keys, self.seed)
        a, b, c = self.cells[self._slots(mixed)]
        return (a ^ b ^ c) == (mixed >> np.uint64(24)).astype(np.uint8)

    @staticmethod
    def build(keys: np.ndarray) -> FuseFilter:
        """Filter over 64-bit keys; repeated keys are allowed."""
        keys = np.unique(keys)
        n = max(2, len(keys))
        segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        segments = max(1, int(np.ceil(room / segment)) - 2) + 2
        for seed in count():
            made = FuseFilter(seed, segment, np.zeros(segments * segment, np.uint8))
            if made._fill(_mixed(keys, seed)):
                return made

    def _fill(self, mixed: np.ndarray) -> bool:
        """Take away keys that are alone in a cell, round by round, then fill cells in reverse."""
        slots = self._slots(mixed)
        keys = np.tile(np.arange(len(mixed)), 3)
        held = np.bincount(slots.ravel(), minlength=len(self.cells))
        total = np.zeros(len(self.cells), np.int64)  # sum of the keys in a cell: the key itself if alone
        np.add.at(total, slots.ravel(), keys)
        alone, rounds = np.flatnonzero(held == 1), []
        while len(alone):
            key, at = np.unique(total[alone], return_index=True)
            rounds.append((key, alone[at]))
            touched = slots[:, key].ravel()
            np.subtract.at(held, touched, 1)
            np.subtract.at(total, touched, np.tile(key, 3))
            alone = np.unique(touched)
            alone = alone[held[alone] == 1]
        if sum(len(key) for key, _ in rounds) < len(mixed):
            return False
        marks = (mixed >> np.uint64(24)).astype(np.uint8)
        for key, slot in reversed(rounds):
            a, b, c = self.cells[slots[:, key]]
            self.cells[slot] = marks[key] ^ a ^ b ^ c ^ self.cells[slot]
        return True
