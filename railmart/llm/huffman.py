"""Canonical length-limited Huffman codes for token ids, coded and decoded in whole arrays.

Decoding is driven by a table of all code words. A bit stream has a checkpoint, the bit offset, at
every ``LANE``-th id, so all lanes of a block are decoded side by side.
"""

from __future__ import annotations

import numpy as np

MOST_BITS = 16
LANE = 256


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Bits per id of the best prefix code with words of at most ``most_bits`` bits (package-merge).

    Ids that never occur get 0 bits, a single id gets 1.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) > 1 << most_bits:
        raise ValueError(f"{len(used)} ids need code words of more than {most_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    # Merge leaves and packages level by level; True marks a leaf.
    levels, now = [], np.zeros(0, dtype=np.int64)
    for _ in range(most_bits):
        both = np.concatenate([weights, now])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        both = both[rank]
        now = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(weights) - 2
    for leaf in reversed(levels):
        leaves = int(leaf[:taken].sum())
        lengths[order[:leaves]] += 1
        taken = 2 * (taken - leaves)
    return lengths


class Code:
    """Canonical code words: shorter first, equal lengths in order of id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = np.int64(1) << (MOST_BITS - self.lengths[ids])
        starts = np.cumsum(spans) - spans
        self.words = np.zeros(len(lengths), dtype=np.int64)
        self.words[ids] = starts >> (MOST_BITS - self.lengths[ids])
        self.table = np.zeros(1 << MOST_BITS, dtype=np.int64)
        self.table[:spans.sum()] = np.repeat(ids, spans)

    def encode(self, ids: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes, bit offset of each lane); texts: number of ids of each text.

        Every text starts at a byte that is a multiple of four, and with a new lane.
        """
        bits = self.lengths[ids]
        before = np.concatenate([[0], np.cumsum(bits)])
        edges = np.concatenate([[0], np.cumsum(texts)])
        room = (before[edges[1:]] - before[edges[:-1]] + 31) // 32
        first = np.concatenate([[0], np.cumsum(room)])
        at = before[:-1] + np.repeat(first[:-1] * 32 - before[edges[:-1]], texts)
        word, shift = at >> 5, at & 31
        value = self.words[ids].astype(np.uint64) << (64 - bits - shift).astype(np.uint64)
        out = np.zeros(int(first[-1]) + 1, dtype=np.uint64)
        if len(ids):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[start]] += np.add.reduceat(value >> np.uint64(32), start)
            out[word[start] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), start)
        nth = np.arange(len(ids)) - np.repeat(edges[:-1], texts)
        return out[:-1].astype(">u4").view(np.uint8), at[nth % LANE == 0]

    def decode(self, data: np.ndarray, lanes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of all lanes in a row; lanes: bit offsets in ``data``, sizes: number of ids of each lane."""
        padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.int64)
        window = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
        order = np.argsort(-sizes, kind="stable")
        at, left = lanes[order].astype(np.int64), sizes[order]
        begin = (np.cumsum(sizes) - sizes)[order]
        out = np.zeros(int(sizes.sum()), dtype=np.uint32)
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, side="left"))
            at = at[:live]
            found = self.table[(window[at >> 3] >> (8 - (at & 7))) & 0xFFFF]
            out[begin[:live] + step] = found
            at = at + self.lengths[found]
        return out
