"""Batch tokenization that encodes each distinct word only once."""

import json
import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cartlake.llm.arrays import from_binary_array, to_binary_array, lengths_to_offsets

# Limits for the per-worker cache of token IDs, which only stores short words.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 256

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UTF8_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Text encoder whose IDs match the ``tokenizers`` library with ``add_special_tokens=False``.

    A plain byte-level tokenizer never merges across the start of a whitespace run, so texts are
    split there and only words missing from the worker's cache are tokenized. Any other tokenizer
    receives whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(definition))
        self._token_bytes = _token_bytes(self._library)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the UTF-8 texts and each text's offset into them."""
        if not self._by_words:
            return self._encode_whole(texts)
        data, offsets = from_binary_array(texts)
        word_offsets = np.sort(np.append(offsets, _word_starts(data)))
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of the distinct ``words``, encoding any cache misses.

        The hash table is built on ``words``, which is the smaller side of the lookup.
        """
        match_indices = pc.index_in(self._known_words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        is_short = pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        indices_to_cache = np.flatnonzero(is_short)[
            : MAX_CACHED_WORDS - len(self._known_words)
        ]
        if indices_to_cache.size:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(indices_to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, ids.take(indices_to_cache)]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, concatenating words to amortize per-call overhead.

        Words are joined only where the tokenizer is guaranteed to split them again. The word
        boundaries are then recovered from the byte lengths of the tokens.
        """
        data, offsets = from_binary_array(words)
        is_chunk_boundary = ~np.isin(offsets, _word_starts(data), kind="table")
        is_chunk_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_chunk_boundary]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._library.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text.decode()])[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            [*map(len, ids)]
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths by ID. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                spec["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and spec["model"]["type"] == "BPE"
        and spec["model"]["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds that are guaranteed to follow non-whitespace."""
    separator_offsets = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    last_bytes = data[separator_offsets - 1]
    penultimate_bytes = data[separator_offsets - 2]
    may_be_multibyte_space = (last_bytes >= 0x80) & np.isin(
        penultimate_bytes, UTF8_SPACE_PENULTIMATE_BYTES
    )
    return separator_offsets[(last_bytes > ord(" ")) & ~may_be_multibyte_space]
