"""A cuckoo filter over 64-bit keys, filled, asked and emptied in NumPy batches.

A key is stored as a 16-bit tag in one of two rows of four slots. ``holds`` may answer
True for a key that was never added (about 1 in 8,000), never False for one that was.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table  # rows x SLOTS tags; 0 is an empty slot

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter that so many keys fill by half at most."""
        return cls(np.zeros((1 << max(4, (2 * keys // SLOTS - 1).bit_length()), SLOTS), np.uint16))

    @classmethod
    def of(cls, keys: np.ndarray, room: int = 0) -> CuckooFilter:
        """A filter that holds distinct ``keys``, with room for at least ``room`` in all."""
        room = max(room, len(keys))
        while not (made := cls.sized(room)).add(keys):
            room *= 2
        return made

    def _tags(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (keys >> np.uint64(48)).astype(np.uint16)
        return np.maximum(tags, 1), (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, rows: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return rows ^ (tags.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        tags, rows = self._tags(keys)
        return ((self.table[rows] == tags[:, None]).any(axis=1)
                | (self.table[self._other(rows, tags)] == tags[:, None]).any(axis=1))

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys that are not held yet. False, with the table spoilt, if it is too full."""
        tags, rows = self._tags(keys)
        for kick in range(MAX_KICKS):
            for _ in range(2):  # each key's one row, then its other
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.table[rows, slot] == 0)
                    _, first = np.unique(rows[free], return_index=True)  # one key for each free slot
                    placed = free[first]
                    self.table[rows[placed], slot] = tags[placed]
                    left = np.ones(len(rows), bool)
                    left[placed] = False
                    tags, rows = tags[left], rows[left]
                    if not len(rows):
                        return True
                rows = self._other(rows, tags)
            _, first = np.unique(rows, return_index=True)  # push one tag out of each full row
            slot = kick % SLOTS
            pushed = self.table[rows[first], slot].copy()
            self.table[rows[first], slot] = tags[first]
            tags[first] = pushed
            rows = self._other(rows, tags)
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out distinct keys that were added."""
        tags, rows = self._tags(keys)
        for at in (rows, self._other(rows, tags)):
            for slot in range(SLOTS):
                here = np.flatnonzero((self.table[at, slot] == tags) & (tags != 0))
                _, first = np.unique(at[here], return_index=True)  # equal tags in a row: one slot for each key
                self.table[at[here[first]], slot] = 0
                tags[here[first]] = 0

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())
