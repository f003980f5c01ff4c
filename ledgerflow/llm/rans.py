"""Entropy coding of token ids with a static range asymmetric numeral system.

All blocks share one frequency table. A block is cut into segments that start
from their own checkpoint (the coder states and the place in the word stream),
so segments, and blocks, decode independently and in parallel; inside a segment
``LANES`` coder states take turns, which lets numpy code a whole row of ids at a
time. A checksum of the ids guards every block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 256
SEGMENT_IDS = 1 << 16
HEADER = struct.Struct("<QIII")


class SharedTable:
    """Frequencies of all ids that occur, scaled to ``2 ** PRECISION``; each id keeps at least one share."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids = np.asarray(ids, np.uint32)[order]
        counts = np.asarray(counts, np.float64)[order]
        room = (1 << PRECISION) - len(self.ids)
        if room < 0:
            raise ValueError("more distinct ids than the table has shares")
        shares = np.ones(len(self.ids), np.int64)
        if len(shares):
            shares += np.floor(counts * (room / counts.sum())).astype(np.int64)
            shares[np.argmax(shares)] += (1 << PRECISION) - shares.sum()
        self.shares = shares.astype(np.uint64)
        self.starts = (np.cumsum(shares) - shares).astype(np.uint64)
        self.symbol_at = np.repeat(np.arange(len(shares), dtype=np.int32), shares)

    def encode(self, ids: np.ndarray) -> bytes:
        """A self-contained block of ``ids``; every id must be in the table."""
        ids = np.ascontiguousarray(ids, "<u4")
        symbols = np.searchsorted(self.ids, ids)
        if len(ids) and (symbols.max() >= len(self.ids) or (self.ids[symbols] != ids).any()):
            raise ValueError("an id is missing from the shared table")
        segments = -(-len(ids) // SEGMENT_IDS)
        steps = -(-len(ids) // (segments * LANES)) if segments else 0
        grid = np.zeros(segments * steps * LANES, np.int64)
        grid[:len(ids)] = symbols
        grid = grid.reshape(segments, steps, LANES)
        state = np.full((segments, LANES), LOWEST)
        words = np.zeros((segments, steps, LANES), "<u4")
        spilled = np.zeros(words.shape, bool)
        for t in reversed(range(steps)):
            share, start = self.shares[grid[:, t]], self.starts[grid[:, t]]
            full = state >= share << np.uint64(63 - PRECISION)
            words[:, t], spilled[:, t] = state & np.uint64(0xFFFFFFFF), full
            state = np.where(full, state >> WORD, state)
            whole = state // share
            state = (whole << np.uint64(PRECISION)) + (state - whole * share) + start
        head = HEADER.pack(len(ids), segments, steps, zlib.crc32(ids))
        sizes = spilled.sum(axis=(1, 2)).astype("<u4")
        return b"".join([head, sizes.tobytes(), state.astype("<u8").tobytes(), words[spilled].tobytes()])

    def decode(self, block: bytes) -> np.ndarray:
        """The ids of a block, all segments at once; raises ``ValueError`` on a damaged block."""
        count, segments, steps, checksum = HEADER.unpack_from(block)
        at = HEADER.size
        sizes = np.frombuffer(block, "<u4", segments, at).astype(np.int64)
        at += 4 * segments
        state = np.frombuffer(block, "<u8", segments * LANES, at).reshape(segments, LANES)
        at += 8 * segments * LANES
        words = np.append(np.frombuffer(block, "<u4", offset=at), np.uint32(0)).astype(np.uint64)
        place = np.cumsum(sizes) - sizes
        out = np.empty((segments, steps, LANES), np.uint32)
        for t in range(steps):
            slot = state & np.uint64((1 << PRECISION) - 1)
            symbol = self.symbol_at[slot]
            out[:, t] = self.ids[symbol]
            state = self.shares[symbol] * (state >> np.uint64(PRECISION)) + slot - self.starts[symbol]
            low = state < LOWEST
            taken = np.cumsum(low, axis=1)
            source = np.minimum(place[:, None] + np.maximum(taken - 1, 0), len(words) - 1)
            state = np.where(low, state << WORD | words[source], state)
            place = place + taken[:, -1]
        ids = np.ascontiguousarray(out.reshape(-1)[:count], "<u4")
        # Every coder state is back where encoding began, unless the words were damaged.
        if zlib.crc32(ids) != checksum or (state != LOWEST).any():
            raise ValueError("checksum of a token block does not match")
        return ids
