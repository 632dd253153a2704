"""Restores words obfuscated by leetspeak, letter spacing or repeated letters.

Uses a noisy channel model. Each input character has a few candidate outputs, each with a cost:
itself, a lookalike letter, a word boundary, or deletion. Viterbi decoding finds the lattice path
that minimises those costs plus the negative log-likelihood under a character language model.
Costs are in nats. Only distinct, ambiguous words are decoded, vectorised across each batch.
"""

from collections.abc import Iterable, Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattvane.llm.batches import (
    code_points,
    to_list_array,
    map_characters,
    offsets,
    run_indices,
    concat_ranges,
    run_start_mask,
    slice_by_weight,
    split_text_batches,
    to_numpy,
)
from wattvane.llm.corpus import aggregate_slot_counts
from wattvane.llm.shingles import split_words

# Maps each leetspeak character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
}

_LOOKALIKE_COST = 2.0
_STRAY_LOOKALIKE_COST = 9.0
_SEPARATOR_COST = 1.0
# If at least a third of a word's characters are separators, few of them are real word boundaries.
_LETTER_SPACING_BOUNDARY_COST = 5.0
_DOUBLING_COST = 7.5
_ELONGATION_COST = 0.5
_BEAM_THRESHOLD = 20.0

_LEADING_PUNCTUATION = "\"'.,:;?[]{}<>)#%&-_~«»“”„‘’¿¡"
_TRAILING_PUNCTUATION = _LEADING_PUNCTUATION + "(!*|…"
_MIN_SPACED_LETTERS = 3
# Longer strings are decoded in segments of this many characters.
_STRETCH = 48
_CHAR_BATCH_SIZE = 1 << 17
_SLICE_BYTES = 1024**2

# The language model's alphabet: a word boundary, a to z, and five buckets for other letters.
_SYMBOL_BITS = 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_BLANK, _NOTHING = ord(" "), 0


def fit_character_model(texts: DataFrame) -> np.ndarray:
    """Fit a character 4-gram language model on the alphabetic words in the ``text`` column.

    Returns the negative log-probability of each symbol given the previous three, with Witten-Bell
    smoothing. The table takes 4 MB regardless of corpus size.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            np.add.at(totals, *_count_ngrams(batch["text"]))
        yield pa.record_batch({"slot": totals.nonzero()[0], "n": totals[totals > 0]})

    counts = aggregate_slot_counts(
        texts.select("text"), count_partition, _NUM_SYMBOLS**_NGRAM_ORDER
    )
    counts = counts.reshape((_NUM_SYMBOLS,) * _NGRAM_ORDER)
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for n_summed_axes in reversed(range(_NGRAM_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(n_summed_axes)))
        backoff_weight = 1 + np.count_nonzero(ngram_counts, axis=-1, keepdims=True)
        probs = (ngram_counts + backoff_weight * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + backoff_weight
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, codes, _ = split_words(texts)
    words = _normalise_words(words)
    is_alpha = to_numpy(pc.utf8_is_alpha(words))
    frequencies = np.bincount(codes, minlength=len(words))[is_alpha]
    chars, lengths = code_points(words.filter(is_alpha))
    starts = offsets(lengths + _NGRAM_ORDER)
    symbols = np.zeros(starts[-1], np.int32)
    symbols[concat_ranges(starts[:-1] + _NGRAM_ORDER - 1, lengths)] = _encode_symbols(
        chars
    )
    ngrams = np.zeros(max(len(symbols) - _NGRAM_ORDER + 1, 0), np.int32)
    for shift in range(_NGRAM_ORDER):
        ngrams = ngrams << _SYMBOL_BITS | symbols[shift : shift + len(ngrams)]
    return ngrams[concat_ranges(starts[:-1], lengths + 1)], np.repeat(
        frequencies, lengths + 1
    )


def deobfuscate_texts(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely decoding of each text as space-separated lower-case words."""
    words, codes, n_words = split_words(texts)
    words, codes, n_words = _join_spaced_letters(
        _normalise_words(words), codes, n_words
    )
    chars, lengths = code_points(words)
    n_letters = np.diff(offsets(map_characters(chars, _is_letter))[offsets(lengths)])
    has_repeat = np.zeros(len(words), bool)
    has_repeat[run_indices(lengths)[~run_start_mask(chars, run_indices(lengths))]] = (
        True
    )
    is_ambiguous = (n_letters > 0) & (has_repeat | (n_letters < lengths))

    ambiguous_words = words.filter(is_ambiguous)
    chunks = slice_by_weight(lengths[is_ambiguous], _CHAR_BATCH_SIZE)
    decoded = [
        word for chunk in chunks for word in _decode(ambiguous_words[chunk], model)
    ]
    words = pc.replace_with_mask(words, is_ambiguous, pa.array(decoded, words.type))
    is_nonempty = (pc.binary_length(words).to_numpy() > 0)[codes]
    n_words = np.diff(offsets(is_nonempty)[offsets(n_words)])
    return pc.binary_join(to_list_array(words.take(codes[is_nonempty]), n_words), " ")


def _normalise_words(words: pa.Array) -> pa.Array:
    lower = pc.utf8_lower(words.cast(pa.string()))
    return pc.utf8_ltrim(
        pc.utf8_rtrim(lower, _TRAILING_PUNCTUATION), _LEADING_PUNCTUATION
    )


def _is_letter(character: str) -> bool:
    return category(character)[0] in "LM"


def _encode_symbols(chars: np.ndarray) -> np.ndarray:
    latin = np.where(chars >= ord("a"), chars - (ord("a") - 1), 0)
    return np.where(chars > ord("z"), 27 + chars % 5, latin).astype(np.int32)


def _join_spaced_letters(
    words: pa.Array, codes: np.ndarray, n_words: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each run of single-character words into one new word, keeping the spaces."""
    singles = np.flatnonzero((pc.utf8_length(words).to_numpy() == 1)[codes])
    text_ids = np.searchsorted(offsets(n_words), singles, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(singles - np.arange(len(singles)), text_ids)
    )
    sizes = np.diff(run_starts, append=len(singles))
    run_starts = run_starts[sizes >= _MIN_SPACED_LETTERS]
    sizes = sizes[sizes >= _MIN_SPACED_LETTERS]
    word_starts = singles[run_starts]
    runs = pc.binary_join(
        to_list_array(words.take(codes[concat_ranges(word_starts, sizes)]), sizes), " "
    )
    codes = codes.copy()
    codes[word_starts] = len(words) + np.arange(len(word_starts))
    n_words = n_words - np.bincount(
        text_ids[run_starts], sizes - 1, len(n_words)
    ).astype(np.int64)
    return (
        pa.concat_arrays([words, runs]),
        np.delete(codes, concat_ranges(word_starts + 1, sizes - 1)),
        n_words,
    )


def _build_lattice(
    chars: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates and their costs: literal, deletion, then lookalikes."""
    substitutions = np.zeros((128, max(map(len, LOOKALIKES.values()))), np.uint32)
    for character, letters in LOOKALIKES.items():
        substitutions[ord(character), : len(letters)] = list(map(ord, letters))
    substitutions = substitutions[np.minimum(chars, 127)]
    is_letter = map_characters(chars, _is_letter) > 0
    is_separator = ~is_letter & (substitutions[:, 0] == 0)
    is_run_start = run_start_mask(chars, word_ids)
    run_ids = np.cumsum(is_run_start)
    is_elongated = np.bincount(run_ids)[run_ids] > 2
    is_spaced = (3 * np.bincount(word_ids, is_separator) >= np.bincount(word_ids))[
        word_ids
    ]

    literal_costs = np.select(
        [is_letter, is_separator & is_spaced, is_separator],
        [0.0, _LETTER_SPACING_BOUNDARY_COST, _SEPARATOR_COST],
        _STRAY_LOOKALIKE_COST,
    )
    deletion_costs = np.select(
        [is_separator, ~is_run_start & is_elongated, ~is_run_start, ~is_letter],
        [_SEPARATOR_COST, _ELONGATION_COST, _DOUBLING_COST, _STRAY_LOOKALIKE_COST],
        np.inf,
    )
    candidates = [
        np.where(is_letter, chars, _BLANK),
        np.full_like(chars, _NOTHING),
        substitutions,
    ]
    substitution_costs = np.where(
        substitutions > 0, _LOOKALIKE_COST * is_run_start[:, None], np.inf
    )
    return np.column_stack(candidates), np.column_stack(
        [literal_costs, deletion_costs, substitution_costs]
    )


def _decode(words: pa.Array, model: np.ndarray) -> list[str]:
    chars, lengths = code_points(words)
    word_ids = run_indices(lengths)
    positions = np.arange(len(chars)) - offsets(lengths)[word_ids]
    decoded = viterbi(
        *_build_lattice(chars, word_ids), positions % _STRETCH == 0, model
    )
    joined = np.insert(decoded, offsets(lengths)[1:-1], ord("\n"))
    lines = (
        joined[joined != _NOTHING]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
        .split("\n")
    )
    return [" ".join(line.split()) for line in lines]


def viterbi(
    candidates: np.ndarray, costs: np.ndarray, is_start: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the candidate at each position along the minimum-cost path through its lattice.

    The lattices are concatenated, each beginning where ``is_start`` is set, and every path ends in
    a word boundary. A path's state is its last three symbols, and only the lowest-cost path in
    each state is extended.
    """
    is_end = np.append(is_start[1:], True)
    position = np.flatnonzero(is_start)
    state = np.zeros(len(position), np.int64)
    cost = np.zeros(len(position))
    node = np.full(len(position), -1)
    backpointers, final_nodes, n_nodes = [], [], 0
    while len(position):
        path, arc = np.nonzero(np.isfinite(costs[position]))
        position = position[path]
        state = state[path]
        parent = node[path]
        candidate = candidates[position, arc]
        is_epsilon = (candidate == _NOTHING) | ((candidate == _BLANK) & (state == 0))
        ngram = state << _SYMBOL_BITS | _encode_symbols(candidate)
        cost = cost[path] + costs[position, arc] + np.where(is_epsilon, 0, model[ngram])
        state = np.select(
            [is_epsilon, candidate == _BLANK], [state, 0], ngram % _NUM_CONTEXTS
        )
        needs_boundary = is_end[position] & (state != 0)
        cost[needs_boundary] += model[state[needs_boundary] << _SYMBOL_BITS]
        state[needs_boundary] = 0

        best = _prune_paths(position, state, cost)
        backpointers.append((position[best], candidate[best], parent[best]))
        node = n_nodes + np.arange(len(best))
        n_nodes = n_nodes + len(best)
        done = is_end[position[best]]
        final_nodes.append(node[done])
        best, node = best[~done], node[~done]
        position = position[best] + 1
        state = state[best]
        cost = cost[best]

    positions, outputs, parents = map(np.concatenate, zip(*backpointers))
    decoded = np.zeros(len(is_start), np.uint32)
    node = np.concatenate(final_nodes)
    while len(node := node[node >= 0]):
        decoded[positions[node]] = outputs[node]
        node = parents[node]
    return decoded


def _prune_paths(
    position: np.ndarray, state: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the index of the lowest-cost path per position and state, after beam pruning."""
    is_run_start = run_start_mask(position)
    min_cost = np.minimum.reduceat(cost, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    beam = np.flatnonzero(cost - min_cost < _BEAM_THRESHOLD)
    quantised_gap = ((cost - min_cost)[beam] * (2**16 / _BEAM_THRESHOLD)).astype(
        np.int64
    )
    keys = (position * _NUM_CONTEXTS + state)[beam]
    order = np.argsort(keys << 16 | quantised_gap, kind="stable")
    return beam[order[run_start_mask(keys[order])]]
