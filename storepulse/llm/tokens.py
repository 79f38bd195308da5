"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from storepulse.llm.tasks import binary_array, flatten_bytes, ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# DataFrames store each token id sequence as a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 48 << 20
_MEMORY_SLOTS = 1 << 22
_WORDS_PER_CALL = 2000
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class TokenEncoder:
    """Batch encoder that produces the same ids as tokenizing each text individually and appending `end_id`.

    A byte-level BPE tokenizer always starts a new token at the last whitespace before a word, and at a period or
    comma after a letter. Texts are split at these boundaries so that token ids can be cached per word.
    For any other kind of tokenizer, texts are not split.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition, self.end_id = definition, end_id
        self._memory: _WordCache | None = None

    @cached_property
    def id_bytes(self) -> int:
        """Number of bytes (2 or 4) needed to store the largest token id."""
        return (
            2
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_before, split_between = self._cutting_places
        is_boundary[:-2] = split_before.take(byte_pairs)
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= split_between.take(byte_pairs)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        if self._memory is None or self._memory.is_full():
            self._memory = _WordCache(self._tokenizer)
        words = binary_array(data, word_offsets).dictionary_encode()
        id_data, id_offsets = flatten_bytes(
            self._memory.ids_of(words.dictionary).take(words.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            id_data.view(ID_TYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cutting_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables by byte pair: whether it is safe to split before the pair, and between its two bytes."""
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        before, between = np.zeros((2, 256, 256), bool)
        if (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(
                token["rstrip"] or re.search(r"[\s.,]", token["content"])
                for token in added_tokens
            )
        ):
            before[list(b" \n"), ord("!") :] = True
            before[
                :,
                [
                    *_UNICODE_SPACE_LEAD_BYTES,
                    *(token["content"].encode()[0] for token in added_tokens),
                ],
            ] = False
            between[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True
        return before, between


class _BinaryArrayBuilder:
    """Arrow-layout binary array backed by buffers that grow in place. Index 0 holds an empty value."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def size(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._offsets.frombytes(
            (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class _WordCache:
    """Cache of token ids by word that uses a fraction of the memory of a dict."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = _BinaryArrayBuilder()
        self._ids = _BinaryArrayBuilder()
        self._entry_by_hash = np.zeros(_MEMORY_SLOTS, np.int32)

    def is_full(self) -> bool:
        return self._words.size() + self._ids.size() > _MEMORY_BYTES

    def ids_of(self, words: pa.Array) -> pa.Array:
        slots = (
            np.fromiter(map(hash, words.to_numpy(zero_copy_only=False)), np.int64)
            % _MEMORY_SLOTS
        )
        entries = self._entry_by_hash[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        misses = words.filter(is_miss)
        entries[is_miss] = self._entry_by_hash[slots[is_miss]] = len(
            self._words
        ) + np.arange(len(misses))
        encoded = [
            self._encode(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words.extend(misses)
        for ids in encoded:
            self._ids.extend(ids)
        return self._ids.take(entries)

    def _encode(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Broadcast:
    """Broadcast a `TokenEncoder` to the executors, so that only the driver needs the tokenizer file.

    Defaults to `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    ship_library(spark)
    return spark.sparkContext.broadcast(TokenEncoder(path.read_text("utf-8"), end_id))
