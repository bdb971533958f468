"""Suffix arrays over word numbers, with array operations only.

Suffixes are sorted by prefix doubling: once they are in order by their first h
words, the place of the suffix h words later puts them in order by 2h.  Only
suffixes that are still tied take part in the next step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sorted_by(*keys: np.ndarray) -> np.ndarray:
    """Order by non-negative keys, the first counting most; one plain sort where keys and index fit 63 bits."""
    size = len(keys[0])
    width = size.bit_length()
    bits = [int(key.max(initial=0)).bit_length() for key in keys]
    if sum(bits) + width > 63:
        return np.lexsort(keys[::-1])
    packed = np.zeros(size, np.int64)
    for key, n in zip(keys, bits, strict=True):
        packed = packed << n | key
    packed = packed << width | np.arange(size)
    packed.sort()
    return packed & ((1 << width) - 1)


@dataclass
class SuffixArray:
    """``order`` lists the starts of the suffixes; ``names[r][i]`` is the place, among all, of the 2**r words at i.

    Places that differ in their words differ in their names.  The end of the
    array counts as a word smaller than all others.
    """

    order: np.ndarray
    names: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` (never the same) have in common."""
        length = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            name = self.names[level]
            length += (name[a + length] == name[b + length]).astype(np.int64) << level
        return length


def suffix_array(words: np.ndarray, depth: int | None = None) -> SuffixArray:
    """Sort the suffixes of non-negative word numbers, by their first ``depth`` words at least (None: wholly)."""
    size = len(words)
    order = _sorted_by(words)
    fresh = np.append(True, np.diff(words[order]) != 0)[:size]
    slots = np.arange(size)
    name = np.full(size + 1, -1, np.int64)
    names, reach = [], 1
    while True:
        first = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        name[order[slots]] = first
        names.append(name.astype(np.int32) if size < 1 << 31 else name.copy())
        tied = ~fresh | np.append(~fresh[1:], False)
        slots, group = slots[tied], np.cumsum(fresh[tied])
        if not len(slots) or depth is not None and reach >= depth:
            return SuffixArray(order, names)
        starts = order[slots]
        later = name[starts + reach] + 1
        moved = _sorted_by(group, later)
        order[slots] = starts[moved]
        group, later = group[moved], later[moved]
        fresh = np.append(True, (np.diff(group) != 0) | (np.diff(later) != 0))
        reach *= 2
