"""Vectorized word tokenization of Arrow batches, using arrays rather than Python strings."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separators. All are ASCII, so UTF-8 can be split without decoding it.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Intermediate arrays are tens of times larger than the input text, so this bounds task memory.
CHUNK_BYTES = 2**20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def as_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list, many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, whole texts) in chunks of about `size` bytes. Nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    cum_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    if not len(texts):
        return
    count = max(round(cum_bytes[-1] / size), 1)
    ends = np.unique(
        np.searchsorted(cum_bytes, cum_bytes[-1] * np.arange(1, count + 1) // count) + 1
    )
    for start, end in itertools.pairwise([0, *ends.tolist()]):
        yield slice(start, end), as_list(texts[start:end])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run over which all `keys` are constant."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changed)


def slice_by_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at the byte `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return as_list(encoded.dictionary), encoded.indices.to_numpy()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:num_windows].copy()
    for offset in range(1, width):
        result *= ODD_MULTIPLIER
        result += hashes[offset : offset + num_windows]
    return result


class TokenizedTexts:
    """A flat index of the words in a batch. Text `i` spans words `bounds[i]` to `bounds[i + 1]`.

    `starts` and `ends` are word offsets into `data`; `text_starts` are text offsets.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes, lower: bool = False):
        joined = b"\n".join(texts)
        self.data = joined.lower() if lower else joined
        self.separators = separators
        table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(self.data.translate(table), bool)
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def array(self) -> pa.Array:
        word_bytes = self.data.translate(None, self.separators)
        return slice_by_offsets(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        vocabulary, codes = distinct(self.array())
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of each n-gram of `width` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray | int) -> pa.Array:
        """Join `lengths` consecutive words from each start index with single spaces."""
        lengths = np.broadcast_to(lengths, start_indices.shape)
        words = self.array().take(concat_ranges(start_indices, lengths))
        word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their high bits that rejects most misses early."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable").astype(np.int32)
        self.hashes = hashes[self.order]
        prefix_bits = len(hashes).bit_length() + 4
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(2**prefix_bits, bool)
        self.occupied[hashes >> self.shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as indices into `probes` and into the original, unsorted hashes."""
        candidates = np.flatnonzero(
            self.occupied[(probes >> self.shift).view(np.int64)]
        )
        starts = np.searchsorted(self.hashes, probes[candidates], "left")
        match_counts = (
            np.searchsorted(self.hashes, probes[candidates], "right") - starts
        )
        return (
            np.repeat(candidates, match_counts),
            self.order[concat_ranges(starts, match_counts)],
        )
