"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from voltsift.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    expand_spans,
    slice_by_byte_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_SPACE = ord(" ")
_NEWLINE = ord("\n")
_MARKS = b".,"
# UTF-8 lead bytes that can start a Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# A space plus Latin letters, which the pre-tokenizer never splits; and a space after such a letter, in token form.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
_SPACE_AFTER_LETTER = re.compile("([A-Za-z]|^[^Ġ]|[Ã-É].)Ġ")
_BATCH_BYTES = 2**18
_WORDS_PER_PHRASE = 64
_TEXTS_PER_CALL = 16


class Encoder:
    """Encodes texts without adding the tokenizer's special tokens, and appends ``end_id`` to each.

    ``path`` defaults to the byte-level vocabulary in ``$TOKENIZER_DIR``. It is read once, in the constructor.
    """

    def __init__(self, path: str | None = None, end_id: int = 0) -> None:
        self.end_id = end_id
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self._tokenizer: Tokenizer | None = None
        self._known: _WordCache | None = None
        config = json.loads(self._definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.largest_id = max(end_id, *ids, *added_tokens)
        self._token_sizes: np.ndarray | None = None
        if _encodes_words_independently(config):
            self._token_sizes = np.zeros(self.largest_id + 1, np.int32)
            self._token_sizes[[*ids, *added_tokens]] = [
                *map(len, vocabulary),
                *map(len, added_tokens.values()),
            ]
            self._starts_word = np.ones(256, bool)
            self._starts_word[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(token[0] for token in added_tokens.values()),
                ]
            ] = False

    def __getstate__(self) -> dict:
        return {**vars(self), "_tokenizer": None, "_known": None}

    def per_worker(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a getter for one shared encoder per Python worker, so that tasks reuse its word cache."""
        worker_state = spark.sparkContext.broadcast({})
        return lambda: worker_state.value.setdefault("encoder", self)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and ``len(texts) + 1`` offsets into them. Nulls are treated as empty."""
        encode = (
            self._encode_each if self._token_sizes is None else self._encode_by_word
        )
        chunks = [np.empty(0, ID_TYPE)]
        lengths = np.empty(len(texts), np.int64)
        for rows in slice_by_byte_size(texts, _BATCH_BYTES):
            ids, offsets = encode(texts[rows])
            chunks.append(np.insert(ids, offsets[1:], self.end_id))
            lengths[rows] = np.diff(offsets) + 1
        return np.concatenate(chunks), lengths_to_offsets(lengths)

    def _encode_each(
        self, texts: pa.Array, use_regex: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if self._token_sizes is not None:
            self._tokenizer.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=use_regex
            )
        chunks = [np.empty(0, ID_TYPE)]
        lengths = []
        strings = texts.fill_null("").to_numpy(zero_copy_only=False)
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL].tolist()
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            lengths += map(len, encoded)
        return np.concatenate(chunks), lengths_to_offsets(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same ids as :meth:`_encode_each` many times faster, by tokenising only uncached words."""
        self._known = self._known or _WordCache()
        data, offsets = flatten_to_bytes(texts)
        boundaries = self._cuts(data, offsets)
        ids, token_offsets = self._known.spell(data, boundaries, self._encode_words)
        return ids, token_offsets[np.searchsorted(boundaries, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries no token spans: word starts (with the leading space), newlines and trailing punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        separators = np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == _NEWLINE))
        separators = separators[
            self._starts_word[data[separators + 1]] & ~is_boundary[separators + 1]
        ]
        before_punctuation = np.flatnonzero(
            np.logical_or.reduce([data[1:] == byte for byte in _MARKS])
        )
        is_boundary[separators] = True
        is_boundary[separators[data[separators] == _NEWLINE] + 1] = True
        is_boundary[
            before_punctuation[_IS_ALPHANUMERIC[data[before_punctuation]]] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word. Plain words skip the pre-tokenizer regex, which takes a third of the tokenizer's time."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain = np.flatnonzero(is_plain)
        others = np.flatnonzero(~is_plain)
        encoded = self._encode_phrases(words.take(plain), False), self._encode_phrases(
            words.take(others), True
        )
        id_lists = pa.concat_arrays(
            [pa.LargeListArray.from_arrays(offsets, ids) for ids, offsets in encoded]
        )
        ordered = id_lists.take(
            np.argsort(np.concatenate([plain, others]), kind="stable")
        )
        return ordered.values.to_numpy(), ordered.offsets.to_numpy()

    def _encode_phrases(
        self, words: pa.Array, use_regex: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined into phrases to reduce overhead. A word without a leading space starts a new phrase."""
        data, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        has_leading_space = (np.diff(offsets) > 1) & (data[starts] == _SPACE)
        continues_phrase = (
            has_leading_space & self._starts_word[data.take(starts + 1, mode="clip")]
        )
        continues_phrase[::_WORDS_PER_PHRASE] = False
        phrases = to_binary_array(
            data, np.append(starts[~continues_phrase], len(data))
        ).cast(pa.large_string())
        ids, _ = self._encode_each(phrases, use_regex)
        return ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)


class _WordCache:
    """A 64 MiB direct-mapped cache from words to token ids. A new word evicts the one in its slot.

    A slot holds the word's bytes (inverted so that padding never matches valid UTF-8), its token count and its ids.
    """

    _SLOT_BITS, _SLOT_WIDTH, _KEY_BYTES, _COUNT, _FIRST_ID = 20, 16, 24, 6, 7
    _KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(
        np.uint64
    )
    _SPREADS = np.array(
        [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
    )

    def __init__(self) -> None:
        self._slots = np.zeros((2**self._SLOT_BITS, self._SLOT_WIDTH), ID_TYPE)

    def spell(
        self,
        data: np.ndarray,
        boundaries: np.ndarray,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the words between ``boundaries``, calling ``encode`` on cache misses."""
        key_sizes = np.minimum(np.diff(boundaries), self._KEY_BYTES)
        windows = np.ndarray(
            len(data),
            f"V{self._KEY_BYTES}",
            np.pad(~data, (0, self._KEY_BYTES)),
            strides=1,
        )
        keys = windows[boundaries[:-1]].view(np.uint64).reshape(
            -1, 3
        ) & self._KEY_MASKS.take(key_sizes, axis=0)
        slot_indices = ((keys @ self._SPREADS) >> (64 - self._SLOT_BITS)).astype(
            np.intp
        )
        slots = self._slots.take(slot_indices, axis=0)
        cached = slots.view(np.uint64)
        misses = np.flatnonzero(
            np.logical_or.reduce(
                [cached[:, part] != keys[:, part] for part in range(3)]
            )
        )

        new_words = to_binary_array(data, boundaries).take(misses).dictionary_encode()
        (new_ids, new_offsets), word_indices = (
            encode(new_words.dictionary),
            new_words.indices.to_numpy(),
        )
        id_buffer = np.concatenate([slots.ravel(), new_ids])
        starts = np.arange(self._FIRST_ID, slots.size, self._SLOT_WIDTH)
        counts = slots[:, self._COUNT].astype(np.intp)
        starts[misses], counts[misses] = (
            slots.size + new_offsets[word_indices],
            np.diff(new_offsets)[word_indices],
        )

        slot_capacity = self._SLOT_WIDTH - self._FIRST_ID
        cacheable = misses[
            (key_sizes[misses] < self._KEY_BYTES) & (counts[misses] <= slot_capacity)
        ]
        ids = id_buffer.take(
            starts[cacheable, None] + np.arange(slot_capacity), mode="clip"
        )
        self._slots[slot_indices[cacheable]] = np.column_stack(
            [keys[cacheable].view(ID_TYPE), counts[cacheable], ids]
        )
        return id_buffer[expand_spans(starts, counts)], lengths_to_offsets(counts)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether tokens map exactly to the text's bytes and never cross byte-level pre-tokenizer boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(map(_SPACE_AFTER_LETTER.search, model["vocab"]))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            {_SPACE, _NEWLINE, *_MARKS}.intersection(token["content"].encode())
            for token in added_tokens
        )
    )
