"""A run-compressed Burrows-Wheeler index over a block of repetitive text."""

from __future__ import annotations

import numpy as np

#: Symbols in the first sorting key, of 9 bits each.
PACKED = 4


def sort_with_places(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of ``bits`` bits in order, and where each stood. Places ride in the free bits, as plain sorts are several times faster."""
    free = len(key).bit_length()
    if bits + free > 63:
        order = np.argsort(key)
        return key[order], order
    both = np.sort((key << free) | np.arange(len(key)))
    return both >> free, both & ((1 << free) - 1)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``symbols`` (0 to 256) in the order of their suffixes, compared over ``depth`` symbols or more."""
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(PACKED, symbols.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(PACKED):
        key = (key << 9) | padded[i:i + n]
    order, rank = np.empty(n, np.int64), np.zeros(n + 1, np.int64)
    # Places in the order whose suffixes are not told apart yet, and the suffixes there.
    open_, at, known, bits = np.arange(n), np.arange(n), PACKED, 9 * PACKED
    while True:
        key, place = sort_with_places(key, bits)
        at = at[place]
        order[open_] = at
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        head = np.flatnonzero(new)
        # Equal suffixes share the first of their places as their rank; 0 stands for the end of the text.
        rank[at] = np.repeat(open_[head[:-1]], np.diff(head)) + 1
        tied = ~(new[:-1] & new[1:])
        open_, at = open_[tied], at[tied]
        if known >= depth or not len(at):
            return order
        half = n.bit_length()
        key, bits = (rank[at] << half) | rank[np.minimum(at + known, n)], 2 * half
        known *= 2


class RunIndex:
    """Texts in one Burrows-Wheeler transform, of which only the ends of its runs are sampled.

    Inside a run, a suffix and its neighbour go on as they did one symbol earlier,
    so the length of their match needs no comparison. ``longest_matches`` compares
    only at the sampled ends and streams the rest along the text."""

    def __init__(self, texts: list[bytes]) -> None:
        sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.ends = np.repeat(self.starts[:-1] + sizes, sizes + 1)
        self.symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 1
        self.symbols[self.starts[1:] - 1] = 0
        order = suffix_order(self.symbols, int(sizes.max(initial=0)) + 1)
        before = self.symbols[order - 1]
        # A text's first symbol follows nothing, so it ends a run on both sides.
        ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
        self.upper, self.lower = order[ends], order[ends + 1]

    def longest_matches(self) -> np.ndarray:
        """For each position, how long a string starts there that also starts elsewhere in the texts."""
        a, b = self.upper, self.lower
        data = np.concatenate([self.symbols, np.full(8, -1, np.int16)]).astype(np.uint8)
        words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
        most = np.minimum(self.ends[a] - a, self.ends[b] - b)
        size, going = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(going):
            differ = words[a[going] + size[going]] ^ words[b[going] + size[going]]
            # The lowest differing bit tells how many of the eight symbols agree.
            low = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(low, np.uint64(1)).astype(np.float64)).astype(np.int64) // 8)
            size[going] += same
            going = going[(same == 8) & (size[going] < most[going])]
        size = np.minimum(size, most)
        reach = np.zeros(len(self.symbols), np.int64)
        np.maximum.at(reach, a, a + size)
        np.maximum.at(reach, b, b + size)
        at = np.arange(len(reach))
        return np.maximum(np.maximum.accumulate(reach) - at, 0)
