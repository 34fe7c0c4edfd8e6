"""Hashed word features of Arrow text columns, computed with numpy over whole batches.

A token is a run of word bytes (ASCII letters and digits, and every byte of a non-ASCII
character) or a run of other visible characters, so ``word!!`` gives ``word`` and ``!!``.  ASCII
letters are lower-cased.  Token hashes come from one running polynomial sum over the bytes:
the hash of a token is a difference of two sums, whatever the token's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)

_CLASS = np.full(256, 2, np.uint8)
_CLASS[:33] = 0
_CLASS[127] = 0
_CLASS[128:] = 1
for _a, _b in ((48, 58), (65, 91), (97, 123)):
    _CLASS[_a:_b] = 1
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``n``."""
    size = max(PIECE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[size] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64) for b in (_BASE, inverse)
        )
    return _powers[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that their highest bits can serve as an index."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


def _tokens(data: np.ndarray, breaks: np.ndarray, stems: tuple[int, ...], words_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the tokens of ``data``; none reaches over a break.

    The first row of the hashes is of whole tokens, the others of their first bytes.
    """
    kind = _CLASS[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[breaks] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    visible = kind[starts] == 1 if words_only else kind[starts] != 0
    starts, ends = starts[visible], ends[visible]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=sums[1:])
    first = sums[starts]
    cuts = [ends, *[np.minimum(ends, starts + k) for k in stems]]
    return np.stack([mix((sums[end] - first) * down[starts] + np.uint64(i)) for i, end in enumerate(cuts)]), starts


def text_tokens(texts: pa.Array, stems: tuple[int, ...] = (), words_only: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, token hashes, row of each token)`` for consecutive groups of rows.

    A group holds about a megabyte of text, or one longer text whose tokens are hashed piece by
    piece.  Null texts have no tokens.  The token hashes have one row for whole tokens and one for
    each length in ``stems``, of the token's first so many bytes.  ``words_only`` leaves out the runs of
    other characters.
    """
    texts = pa.chunked_array([texts]).cast(pa.large_string()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0)
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1)
        end = min(end, n)
        hashes, rows = [], []
        lo, stop = int(offsets[first]), int(offsets[end])
        while lo < stop:
            hi = min(stop, lo + PIECE_BYTES)
            if hi < stop:  # a long text: cut where white space stands
                blanks = np.flatnonzero(_CLASS[data[lo:hi]] == 0)
                while not len(blanks) and hi < stop:
                    hi = min(stop, hi + PIECE_BYTES)
                    blanks = np.flatnonzero(_CLASS[data[lo:hi]] == 0)
                if hi < stop:
                    hi = lo + int(blanks[-1]) + 1
            inside = offsets[first + 1 : end]
            breaks = inside[(inside > lo) & (inside < hi)] - lo
            h, at = _tokens(data[lo:hi], breaks, stems, words_only)
            hashes.append(h)
            rows.append(np.searchsorted(offsets[first + 1 : end + 1], at + lo, side="right") + first)
            lo = hi
        yield (
            first,
            end,
            np.concatenate(hashes, axis=1) if hashes else np.zeros((1 + len(stems), 0), np.uint64),
            np.concatenate(rows) if rows else np.zeros(0, np.int64),
        )
        first = end


def gram_features(hashes: np.ndarray, rows: np.ndarray, gaps: tuple[int, ...], bits: int, repeats: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(feature index, row)`` of all single tokens, their stems, and token pairs at the given distances.

    Distance 1 gives word bigrams; larger distances give skip-grams.  Pairs stay within a row.  With
    ``repeats``, one feature stands for any token that comes three times in a row, and one for any
    that comes in every second place.
    """
    shift = np.uint64(64 - bits)
    index, of = list(hashes >> shift), [rows] * len(hashes)
    hashes = hashes[0]
    for gap in gaps:
        same = rows[gap:] == rows[:-gap]
        pair = mix(hashes[:-gap][same] * _PAIR + hashes[gap:][same] * np.uint64(2 * gap + 1))
        index.append(pair >> shift)
        of.append(rows[gap:][same])
    for gap in (1, 2) if repeats else ():
        again = (hashes[: -2 * gap] == hashes[gap:-gap]) & (hashes[gap:-gap] == hashes[2 * gap :]) & (rows[: -2 * gap] == rows[2 * gap :])
        of.append(rows[2 * gap :][again])
        index.append(np.full(len(of[-1]), gap, np.uint64))
    return np.concatenate(index).astype(np.int64), np.concatenate(of)
