"""Texts of Arrow batches as byte arrays, and word, substring and shingle
hashes over them with numpy.

Words are runs of bytes that a separator table does not name; letters A-Z count
as a-z. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters: bytes of multi-byte characters stay in words.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest array made is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def prefix_hashes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running hashes from which :func:`span_hashes` takes those of substrings."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end): equal substrings, equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * _power(_BASE_INVERSE, len(prefix))[starts])


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into runs of rows with about ``limit`` bytes of text (a
    longer text stands alone). Yields the rows, their texts' bytes one after the
    other, and the offsets of each text in them. Null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, ends, content = texts.buffers()
        if not len(texts):
            continue
        offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            stop = min(stop, row + 10_000)
            yield (
                batch.slice(row, stop - row),
                data[offsets[row] : offsets[stop]],
                offsets[row : stop + 1] - offsets[row],
            )
            row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; no word crosses from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~separators[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    before[bounds] = False
    after[bounds - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words in order, and the index of the first word
    of each text (with the total at the end)."""
    starts, ends = word_spans(data, offsets, separators)
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the index of each text's first
    one. A text with fewer words, but at least one, has one run of all of them."""
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[:-1][row]
    left = counts[row] - place
    total = np.zeros(len(words), np.uint64)
    for j in range(width):
        factor = np.uint64(2 * (0x632BE59BD9B4E019 * (j + 1) % (1 << 62)) + 1)
        shifted = np.zeros(len(words), np.uint64)
        shifted[: max(0, len(words) - j)] = words[j:]
        total += np.where(left > j, shifted * factor, np.uint64(0))
    keep = (left >= width) | ((place == 0) & (left < width))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(counts)))])
