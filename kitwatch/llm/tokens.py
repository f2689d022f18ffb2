"""Batch tokenization with a word cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from kitwatch.llm import arrays

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# An encoder clears its cache when the cached words exceed this many bytes.
_MAX_CACHE_BYTES = 12 << 20
_WORDS_PER_CALL = 200
_BOUNDARY_CHARS = " \n,."
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_token_widths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is plain byte-level BPE.

    Such a tokenizer always starts a new token at the boundaries found by ``_is_token_boundary``,
    so texts can be split and concatenated there without changing their token ids.
    """
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not (
        isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and tokenizer.normalizer is None
        and not any(token.lstrip or token.rstrip for token in added_tokens.values())
        and all(
            set(_BOUNDARY_CHARS).isdisjoint(token.content)
            for token in added_tokens.values()
        )
    ):
        return None
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, token_id in vocabulary.items():
        widths[token_id] = len(token.encode() if token_id in added_tokens else token)
    return widths


class Encoder:
    """Caching encoder that matches the tokenizer's ids. Without ``widths``, texts are not split."""

    def __init__(self, tokenizer: Tokenizer, widths: np.ndarray | None) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._widths = tokenizer, widths
        self._words = self._word_ids = _EMPTY_BINARY_ARRAY

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the bounds of each text within them."""
        data, bounds = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._widths is not None:
            is_boundary[:-1] = _is_token_boundary(data)
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words = self._word_ids = _EMPTY_BINARY_ARRAY
        # Dictionary indices follow first-occurrence order, so cached words keep their indices.
        num_cached = len(self._words)
        words = arrays.segments_to_binary(data, split_offsets).dictionary_encode()
        merged = pa.concat_arrays([self._words, words.dictionary]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._tokenize(merged.dictionary[num_cached:])]
        )
        self._words, self._word_ids = merged.dictionary, word_ids
        encoded = word_ids.take(merged.indices[num_cached:]).take(words.indices)
        ids, word_bounds = arrays.flatten_bytes(encoded)
        return (
            ids.view(TOKEN_DTYPE),
            word_bounds[np.searchsorted(split_offsets, bounds)] // TOKEN_DTYPE.itemsize,
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if self._widths is None:
            encoded = (
                np.array(self._ids(word), TOKEN_DTYPE).tobytes()
                for word in words.to_pylist()
            )
            return pa.array(encoded, pa.binary())
        # Call overhead equals the cost of one word, so concatenate words and split their ids afterwards.
        data, bounds = arrays.flatten_bytes(words)
        can_concat = np.append(_is_token_boundary(data)[bounds[:-1]], False)
        can_concat[::_WORDS_PER_CALL] = False
        chunks = arrays.segments_to_binary(data, bounds[~can_concat]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), TOKEN_DTYPE)
        return arrays.segments_to_binary(
            ids, np.searchsorted(arrays.lengths_to_bounds(self._widths[ids]), bounds)
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


def _is_token_boundary(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines after a visible character, and commas and periods after a-z.

    Only ASCII and two-byte UTF-8 characters are recognised. Text is not split after any others.
    """
    after_visible, after_letter = np.zeros((2, len(data)), bool)
    after_visible[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter[1:] = data[:-1] - ord("a") < 26
    space, newline, comma, period = (
        data == ord(character) for character in _BOUNDARY_CHARS
    )
    return (after_visible & (space | newline)) | (after_letter & (comma | period))
