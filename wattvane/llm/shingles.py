"""Split texts into words and compute their word shingle sets as 63-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wattvane.llm.batches import offsets, concat_ranges, run_start_mask, splitmix64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the dictionary of distinct words, the dictionary index of each word in each text, and
    the word count per text.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    text_offsets = word_lists.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_word), text_offsets)
    return words.dictionary, codes[is_word], np.diff(text_offsets - n_empty_before)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes and the number of hashes per text.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a
    single shingle of all its words, and a text with no words produces none.
    """
    vocabulary, codes, n_words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so shingles never cross into the next one.
    starts = offsets(n_words + shingle_size)
    padded_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = word_hashes[codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = splitmix64(hashes + padded_hashes[shift : shift + len(hashes)])
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    hashes = (hashes[concat_ranges(starts[:-1], n_shingles)] >> np.uint64(1)).view(
        np.int64
    )

    text_offsets = offsets(n_shingles)
    for start, end in zip(text_offsets, text_offsets[1:]):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[text_offsets[:-1][n_shingles > 0]] = True
    return hashes[is_first_occurrence], np.diff(
        offsets(is_first_occurrence)[text_offsets]
    )
