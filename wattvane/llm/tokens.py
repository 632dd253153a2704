"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wattvane.llm.batches import flatten_bytes, to_list_array, offsets

# Non-ASCII Unicode whitespace code points.
_UNICODE_WHITESPACE = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_MEMO_BYTES = 32 * 1024**2
_WORDS_PER_CALL = 2048


class BatchEncoder:
    """A faster, batched equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges a visible character with following whitespace, or a letter with
    following punctuation. Texts are split at those boundaries, and each distinct word is encoded
    once and stored in a size-bounded cache. Other tokenizer types fall back to whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_word_splitting(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def __reduce__(self):
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(enc.ids for enc in encodings), np.uint32
            )
            return ids, offsets([len(enc) for enc in encodings])
        words, text_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        matches = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(cache_misses))
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(cache_misses)]
        )
        return self._known_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[start : start + _WORDS_PER_CALL].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate([np.empty(0, np.uint32), *id_chunks])
        word_offsets = np.searchsorted(
            offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
        )
        return to_list_array(ids, np.diff(word_offsets))


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token can span.

    Returns the words and each text's offset into them. The final offset is the total word count.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") :, list(b" \n")] = True
    is_boundary[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    # Detect multi-byte whitespace by its last two bytes. A false positive only skips a split.
    is_space_suffix = np.zeros((256, 256), bool)
    for code_point in _UNICODE_WHITESPACE:
        is_space_suffix[tuple(chr(code_point).encode()[-2:])] = True

    splits = np.flatnonzero(data[1:] < ord("A")) + 1
    prev = data[splits - 1]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[
        splits[
            is_boundary[prev, data[splits]] & ~is_space_suffix[data[splits - 2], prev]
        ]
    ] = True
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, text_offsets)
