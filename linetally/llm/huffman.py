"""Canonical, length-limited Huffman codes for token ids, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest code in bits; the decoding table has 2 ** 18 entries.
MAX_BITS = 18
#: The decoder can start at every so many ids of a block.
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0: the id doesn't occur), by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    leaf_flags, packages = [], np.zeros(0)
    for _ in range(max_bits):
        both = np.concatenate((weights, packages))
        order = np.argsort(both, kind="stable")
        leaf_flags.append(order < len(weights))
        both = both[order]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for flags in reversed(leaf_flags):
        leaves = int(flags[:take].sum())
        lengths[used[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


@dataclass
class HuffmanCode:
    """Codes are numbered by length, then id, so the lengths alone define them."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        size = self.lengths[order].astype(np.int64)
        self.bits = int(size[-1]) if len(size) else 1
        space = np.int64(1) << (self.bits - size)
        begin = np.cumsum(space) - space
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = (begin >> (self.bits - size)).astype(np.uint64)
        self._ids = np.zeros(1 << self.bits, np.uint32)
        self._sizes = np.ones(1 << self.bits, np.int64)
        self._ids[:int(space.sum())] = np.repeat(order, space)
        self._sizes[:int(space.sum())] = np.repeat(size, space)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream, and the bit offset of every :data:`CHECKPOINT_IDS`-th id."""
        size = self.lengths[ids].astype(np.int64)
        end = np.cumsum(size)
        at = end - size
        word, place = at >> 5, (64 - (at & 31) - size).astype(np.uint64)
        spread = self.codes[ids] << place
        n = (int(end[-1]) >> 5) + 2 if len(ids) else 0
        # Codes don't overlap, so adding them up is the same as or-ing them; sums stay below 2 ** 32.
        high = np.bincount(word, (spread >> np.uint64(32)).astype(np.float64), n)
        low = np.bincount(word + 1, (spread & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return (high + low).astype(np.uint64).astype(">u4").tobytes(), at[::CHECKPOINT_IDS]

    def decode(self, stream: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """All ids of a block; every stretch between two checkpoints is decoded at the same time."""
        data = np.frombuffer(stream + b"\0" * 8, np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, found = checkpoints.astype(np.int64), np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
        last, mask = len(window) - 1, (1 << self.bits) - 1
        for step in range(min(CHECKPOINT_IDS, n_ids)):
            code = (window[np.minimum(at >> 3, last)] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & mask
            found[step] = self._ids[code]
            at = at + self._sizes[code]
        return found.T.reshape(-1)[:n_ids]
