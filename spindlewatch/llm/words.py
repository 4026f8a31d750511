"""Vectorized tokenization and token hashing, without creating a Python object per token."""

import numpy as np
import pyarrow as pa

from spindlewatch.llm.arrays import sliding_uint64, lengths_to_offsets, mix64

BATCH_BYTES = 1 << 19
_SPACE = ord(" ")
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    A word is a run of digits, letters and non-ASCII characters. ASCII letters are lowercased.
    Word i is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text t spans word indices
    `firsts[t]:firsts[t + 1]`. `hashes` cover only a word's length and its first and last eight
    bytes, so different words can collide.
    """

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *raw, b""]).translate(_WORD_BYTES)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in raw])
        )
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(raw)), self.counts)

        lengths = self.ends - self.starts
        windows = self._eights = sliding_uint64(self.data)
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        hashes = mix64(windows[self.starts] << excess_bits >> excess_bits)
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] += mix64(windows[self.ends[long_words] - 8])
        self.hashes = mix64(hashes + lengths.astype(np.uint64))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each `size`-word shingle within a text."""
        count = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, size):
            hashes = mix64(hashes) + self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return start_indices, hashes[start_indices]

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and `size`-byte (1 to 8) prefix hashes, skipping shorter words."""
        indices = np.flatnonzero(self.ends - self.starts >= size)
        return indices, mix64(
            mix64(self._eights[self.starts[indices]] & (1 << 8 * size) - 1)
        )

    def phrases(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return the text of each word range [start, end). Repeated spaces are not collapsed."""
        bounds = zip(
            self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
        )
        return pa.array((self.data[start:end] for start, end in bounds), pa.string())
