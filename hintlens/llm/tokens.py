"""Tokenizes whole texts with a published vocabulary in the JSON format of ``tokenizers``.

A few frequent words make up most of a corpus. If the tokenizer never merges a word with trailing
whitespace, each task therefore encodes each distinct word once and caches its token ids.
"""

import hashlib
import json
import os
import re
from dataclasses import dataclass
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hintlens.llm.batches import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_texts,
)

MAX_VOCABULARY_BYTES = 64 << 20
# A task's cache of words and token ids is cleared when it exceeds this size.
CACHE_BYTES = 48 << 20
# Approximate input size per tokenizer call, kept small because encodings use a lot of memory.
ENCODE_BYTES = 4 << 10

TOKEN_ID = np.dtype("<u4")

# Delimits words encoded in one call. No word can contain it, as it would be split at the space.
_SEPARATOR = "<|x >"
_EMPTY_WORD_TABLE = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

# Normalizers whose effect on a word does not depend on the surrounding text.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file broadcast to executors. ``version`` changes whenever its content does."""

    version: str
    definition: Broadcast
    by_word: bool

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Load the file ``name`` from a local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        content = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        by_word = _supports_per_word_encoding(content)
        return cls(version, spark.sparkContext.broadcast(content), by_word)


def _supports_per_word_encoding(content: bytes) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition[component]
        return step.get(sequence_key, [step]) if step else []

    def pre_tokenize(*texts: str) -> list[str]:
        split = Tokenizer.from_buffer(content).pre_tokenizer.pre_tokenize_str
        return [piece for text in texts for piece, _ in split(text)]

    definition = json.loads(content)
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    # Test each character class on both sides of each kind of word boundary.
    words = [
        space + char
        for space in " \n"
        for pair in product("aZé1.'", repeat=2)
        for char in pair
    ]
    words += [" a", ".", " a", ","]
    return (
        [step["type"] for step in pre_tokenizers]
        in (["ByteLevel"], ["Split", "ByteLevel"])
        and pre_tokenize(*words) == pre_tokenize("".join(words))
        and not pre_tokenizers[-1]["add_prefix_space"]
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            not (
                re.search(r"[\s.,]", token["content"])
                or token["rstrip"]
                or token["single_word"]
            )
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """A per-task tokenizer with a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(vocabulary.definition.value)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        if self._by_word:
            self._tokenizer.add_special_tokens([_SEPARATOR])
        self._memo = _EMPTY_WORD_TABLE

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        return pa.array(np.diff(self.encode(texts)[1]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        words, bounds = self._words(texts)
        ids, offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.view(TOKEN_ID), offsets[bounds] // TOKEN_ID.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return binary token ids for the distinct ``words``, encoding and caching any misses."""
        if self._memo.nbytes > CACHE_BYTES:
            self._memo = _EMPTY_WORD_TABLE
        # Build the hash table from this batch's words only, so that it fits in the CPU cache.
        positions = pc.index_in(self._memo["word"], words)
        hits = positions.drop_null().to_numpy()
        ids = self._memo["ids"].filter(positions.is_valid())
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        uncached = words.take(misses)
        encoded = [
            self._encode_each(uncached[chunk])
            for chunk in slice_texts(uncached, ENCODE_BYTES)
        ]
        new_entries = pa.table({"word": uncached, "ids": pa.concat_arrays(encoded)})
        self._memo = pa.concat_tables([self._memo, new_entries])
        return pa.concat_arrays([*ids.chunks, *encoded]).take(
            np.argsort(np.append(hits, misses))
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words. A missed boundary only produces a longer word.

        A space or line feed starts a word if it follows visible ASCII or a two-byte character from
        U+00C0 on, none of which is whitespace. A period or comma starts one if it follows a to z.
        """
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = True
        if self._by_word:
            spaces = (
                np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
            )
            prev, lead = data[spaces - 1], data[spaces - 2]
            boundaries[
                spaces[(prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)]
            ] = True
            punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
            boundaries[
                punct[(data[punct - 1] >= ord("a")) & (data[punct - 1] <= ord("z"))]
            ] = True
        boundaries = np.flatnonzero(boundaries)
        words = binary_array(data, boundaries).view(pa.string())
        return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        inputs = texts.to_numpy(zero_copy_only=False).tolist()
        if self._by_word:
            inputs = [_SEPARATOR.join([*inputs, ""])]
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        if not self._by_word:
            return binary_array(
                ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
            )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return binary_array(
            ids[~is_separator],
            lengths_to_offsets(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1),
        )
