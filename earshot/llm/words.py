"""Words of whole Arrow string columns as 64-bit hashes, without Python loops.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are read straight from the Arrow buffers, in
pieces that end at white space, so memory follows the piece and not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[_WHITE] = 0
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of ``left`` followed by ``right``, element by element."""
    return mix(left * np.uint64(_BASE) + right)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, one per start."""
    if len(words) < length:
        return words[:0]
    runs, built, doubled, span = None, 0, words, 1
    while True:
        if length & span:
            tail = doubled[built:]
            runs = tail if runs is None else join_hashes(runs[:len(tail)], tail[:len(runs)])
            built += span
        span *= 2
        if span > length:
            return runs[:len(words) - length + 1]
        doubled = join_hashes(doubled[:-(span // 2)], doubled[span // 2:])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES), _powers(_BASE_INVERSE, PIECE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (plus the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def replace_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with each byte replaced by that of ``table``, to give words other borders; null becomes empty."""
    data, offsets = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(table[data]))


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and each text's first word (plus the end).

    ``fold_case`` takes the letters A to Z as a to z. Null texts have no words.
    """
    data, offsets = text_bytes(texts)
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):
            white = np.flatnonzero(_WHITE[data[max(at, end - 4096):end]])
            if len(white):
                end = max(at, end - 4096) + int(white[-1]) + 1
                break
            end = min(end + 4096, len(data))
        piece = data[at:end]
        word = ~_WHITE[piece]
        first = word.copy()
        first[1:] &= ~word[:-1]
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[edges] = word[edges]
        first = np.flatnonzero(first)
        if len(first):
            up, down = (_UP, _DOWN) if len(piece) <= PIECE_BYTES else (
                _powers(_BASE, len(piece)), _powers(_BASE_INVERSE, len(piece)))
            sums = np.add.reduceat(values[piece] * up[:len(piece)], first)
            hashes.append(mix(sums * down[first]))
            starts.append(first + at)
        at = end
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return hashes, starts, np.searchsorted(starts, offsets)


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  most_bytes: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
