"""Encode texts with a Hugging Face `tokenizers` file."""

import os
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

ID_BYTES = 4
PORTION_BYTES = 8 << 20

_MAX_CACHE_BYTES = 64 << 20
_WORD_BATCH_SIZE = 128
_SPACING_PROBES = ["one two", " one\ttwo\r\n\nthree  ", "it 's 12 3 !? \u0301e"]


class Encoder:
    """Encodes each text as a binary value of little-endian uint32 token IDs.

    The tokenizer file is read at construction and serialized with the encoder, so executors do not
    need a copy. No special tokens are added, and truncation and padding are disabled.

    Use `by_word` for tokenizers that split on whitespace and discard it. Each distinct word is then
    encoded once and stored in a bounded cache, which produces the same IDs many times faster.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        probes = pa.array(_SPACING_PROBES)
        if by_word and self._ids_by_word(probes) != self._ids_whole(probes):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied by word"
            )

    def broadcast(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast this encoder and return a function that tasks call to retrieve it.

        Only built-in types are broadcast, so executors do not need this package installed. Tasks
        on the same worker share that state, including the word cache.
        """
        state = {"_definition": self._definition, "_by_word": self._by_word}
        broadcast_state = spark.sparkContext.broadcast(state)

        def get_encoder() -> Encoder:
            encoder = Encoder.__new__(Encoder)
            encoder.__dict__ = broadcast_state.value
            return encoder

        return get_encoder

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text. Texts must not be null."""
        ids = self._ids_by_word(texts) if self._by_word else self._ids_whole(texts)
        offsets = ids.offsets.to_numpy() * ID_BYTES
        values = ids.values.to_numpy().astype("<u4")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def _ids_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            (encode([text.as_py()])[0].ids for text in texts), pa.list_(pa.uint32())
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each batch of words as one sequence to avoid allocating an object per word."""
        encode = partial(
            self._tokenizer.encode, is_pretokenized=True, add_special_tokens=False
        )
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        counts = [[0]]
        for start in range(0, len(word_list), _WORD_BATCH_SIZE):
            encoding = encode(batch := word_list[start : start + _WORD_BATCH_SIZE])
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))

    def _ids_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        hits = self._memory.filter(pc.is_in(self._memory["word"], encoded.dictionary))
        misses = encoded.dictionary.filter(
            pc.invert(pc.is_in(encoded.dictionary, hits["word"]))
        )
        new_entries = pa.table({"word": misses, "ids": self._ids_of_words(misses)})
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        num_retained = len(self._memory) // (
            2 if self._memory.nbytes > _MAX_CACHE_BYTES else 1
        )
        self._memory = pa.concat_tables(
            [self._memory.slice(0, num_retained), new_entries]
        )

        lookup = pa.concat_tables([hits, new_entries])
        indices = pc.index_in(encoded.dictionary, lookup["word"]).take(encoded.indices)
        ids = lookup["ids"].combine_chunks().take(indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    @cached_property
    def _memory(self) -> pa.Table:
        return pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    @cached_property
    def _tokenizer(self):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def load_word_encoder(directory: str | None = None) -> Encoder:
    """Load the `word_bpe_49k.json` encoder from `directory`, which defaults to $TOKENIZER_DIR."""
    return Encoder(
        f"{directory or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", by_word=True
    )
