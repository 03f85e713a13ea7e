"""Detect documents that contain exact or approximate copies of benchmark test items.

If an item is split into ``k + 1`` segments, at least one segment is unchanged after ``k`` edits.
Tasks therefore search only for exact segment matches, then compute the edit distance around each
hit with Myers' bit-parallel algorithm ("A fast bit-vector algorithm for approximate string matching
based on dynamic programming", 1999). No passage within the edit budget is missed, and no text is
shuffled.

Thousands of items may share a segment, such as "which of the following", so hits are prefiltered in
bounded batches using a lower bound on the distance: the number of item words missing near the hit.

An edit inserts, deletes or replaces a word. Case, punctuation and whitespace are ignored, and each
ideograph counts as a word.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from assaylake.llm.rows import pack_with_key, unpack
from assaylake.llm.words import (
    NOT_ALPHANUMERIC,
    SPAN_FIELDS,
    HashIndex,
    Texts,
    Words,
    iter_batch_slices,
    concat_ranges,
    sanitise_text,
    make_text_udf,
)
from assaylake.scratch import Staged

BLOCK_BYTES = 16 * 2**20

# Longer segments are looked up by a prefix of this many words, which only adds false positives.
_MAX_PROBE_LENGTH = 8
_SIGNATURE_BITS = 1024
_HITS_AT_ONCE, _WORDS_AT_ONCE = 2**14, 2**20
_NON_ASCII_SEPARATORS = r"[^\PP\x00-\x7F]|[^\PZ\x00-\x7F]"


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``matches`` column of the passages that approximately match a ``benchmark`` item.

    The full text is searched. Each match has the ``item_id``, its edit ``distance``, and the
    passage's ``first_word``, ``start`` and ``end``; matches are sorted by those fields. For
    adjacent or overlapping matches of one item, the lowest distance is reported, with ties going to
    the earliest. Up to ``error_rate`` of an item's words may be edited, provided ``min_words``
    remain. Null items never match, nor do items shorter than ``min_words``, which occur in clean
    text by chance. Null and empty texts have no matches. Duplicate items count once.

    Tasks hold about ``block_bytes`` of items at a time, so a larger benchmark takes several passes.
    """
    matched_df = _find_matches(docs, benchmark, error_rate, min_words, block_bytes)
    return unpack(matched_df, matches=sort_array("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``match_benchmark`` finds no matches, unchanged."""
    matched_df = _find_matches(docs, benchmark, error_rate, min_words, block_bytes)
    return unpack(matched_df.filter(array_size("matches") == 0))


def closest_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and earliest end of the best match of ``pattern`` in ``text``.

    Each column of the distance matrix is encoded as bit vectors of its positive and negative deltas.
    """
    word_masks: dict[int, int] = {}
    for bit, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << bit
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        equal = word_masks.get(word, 0) | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos | equal) & mask
        h_pos = v_neg | mask & ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = diag_zero & h_pos << 1
        best = min(best, (distance, end))
    return best


class _BenchmarkIndex:
    """A block of benchmark items, indexed by segment hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words, self._words = _read(items["text"].combine_chunks().cast(pa.string()))
        self._ids = items["item_id"].combine_chunks()
        self._bounds = words.bounds
        sizes = words.counts
        self._budgets = np.minimum(
            (sizes * error_rate + 1e-9).astype(np.int64), sizes - min_words
        )
        self._signatures = _signatures(self._words, self._bounds[:-1], self._bounds[1:])

        n_segments = (self._budgets + 1).clip(0)
        self._items = np.repeat(np.arange(len(sizes)), n_segments)
        indices = concat_ranges(n_segments)
        self._offsets, ends = (
            idx * sizes[self._items] // n_segments[self._items]
            for idx in (indices, indices + 1)
        )
        lengths = np.minimum(ends - self._offsets, _MAX_PROBE_LENGTH)
        self._lengths = set(lengths.tolist())
        starts = self._bounds[self._items] + self._offsets
        hashes = np.zeros(len(lengths), np.uint64)
        for length, ngram_hashes in self._runs(self._words):
            hashes[lengths == length] = ngram_hashes[starts[lengths == length]]
        self._index = HashIndex(hashes)

    def match(self, chunk: pa.Array) -> pa.ListArray:
        words, hashes = _read(chunk)
        matches = []
        for item, start, end in self._windows(words, hashes):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            window = hashes[start:end].tolist()
            distance, stop = closest_end(pattern, window)
            if distance <= self._budgets[item]:
                _, length = closest_end(pattern[::-1], window[:stop][::-1])
                matches.append(
                    (start + stop - length, start + stop - 1, item, distance)
                )
        firsts, lasts, items, distances = (
            np.array(sorted(matches), np.int64).reshape(-1, 4).T
        )
        return words.spans(
            firsts, lasts, item_id=self._ids.take(items), distance=distances
        )

    def _runs(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed segment length with the hashes of all word n-grams of that length."""
        ngram_hashes = np.zeros(len(words) + 1, np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[length - 1 :]
            )
            if length in self._lengths:
                yield length, ngram_hashes

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, ngram_hashes in self._runs(words):
            yield from self._index.find_in_batches(ngram_hashes, _HITS_AT_ONCE)

    def _fewest_edits(
        self, items: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on edit distance: the item's signature bits absent from its window."""
        windows, inverse = np.unique(
            starts * (len(words) + 1) + ends, return_inverse=True
        )
        absent = ~_signatures(words, *np.divmod(windows, len(words) + 1))
        return np.bitwise_count(self._signatures[items] & absent[inverse]).sum(
            1, dtype=np.int64
        )

    def _windows(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Return candidate ``[item, start, end]`` windows around segment hits, merging overlaps."""
        windows = []
        for positions, segments in self._hits(hashes):
            items = self._items[segments]
            origins = positions - self._offsets[segments]
            sizes = self._bounds[items + 1] - self._bounds[items]
            budgets = self._budgets[items]
            next_doc = np.searchsorted(words.bounds, positions, "right")
            starts = np.maximum(origins - budgets, words.bounds[next_doc - 1])
            ends = np.minimum(origins + sizes + budgets, words.bounds[next_doc])
            is_candidate = self._fewest_edits(items, hashes, starts, ends) <= budgets
            windows += _merge_windows(
                np.column_stack([items, starts, ends])[is_candidate].tolist()
            )
        return _merge_windows(windows)


def _merge_windows(windows: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for item, start, end in sorted(windows):
        if merged and item == merged[-1][0] and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([item, start, end])
    return merged


def _signatures(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a bitset signature for each range of hashed ``words``, setting one bit per word."""
    signatures = []
    for batch in iter_batch_slices(
        ends - starts + _SIGNATURE_BITS // 8, _WORDS_AT_ONCE
    ):
        lengths = ends[batch] - starts[batch]
        rows = np.repeat(np.arange(len(lengths)), lengths)
        bits = np.zeros((len(lengths), _SIGNATURE_BITS), bool)
        bits[
            rows, words[starts[batch][rows] + concat_ranges(lengths)] % _SIGNATURE_BITS
        ] = True
        signatures.append(np.packbits(bits, axis=1))
    return np.concatenate(signatures).view(np.uint64)


def _read(chunk: pa.Array) -> tuple[Words, np.ndarray]:
    texts = Texts.of(pc.replace_substring_regex(chunk, _NON_ASCII_SEPARATORS, " "))
    words = texts.split(NOT_ALPHANUMERIC, split_ideographs=True)
    return words, words.hashes(
        lambda tokens: pc.utf8_lower(pc.utf8_normalize(tokens, "NFKD"))
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    min_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``(row, matches)``, staging all but the last pass so a task holds only one block."""
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    items_df = benchmark.select("item_id", sanitise_text(col("text")).alias("text"))
    n_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    id_type = dict(items_df.dtypes)["item_id"]
    schema = f"array<struct<item_id: {id_type}, distance: long, {SPAN_FIELDS}>>"

    def add_block_matches(df: DataFrame, block_id: int) -> DataFrame:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        index = _BenchmarkIndex(block_df.distinct().toArrow(), error_rate, min_words)
        new_matches = make_text_udf(index.match, schema)(col("row.text"))
        return df.select("row", concat("matches", new_matches).alias("matches"))

    matched_df = add_block_matches(pack_with_key(docs, matches=array().cast(schema)), 0)
    previous = None
    for block_id in range(1, n_blocks):
        staged = Staged(matched_df)
        if previous:
            previous.discard()
        matched_df = add_block_matches(staged.rows, block_id)
        previous = staged
    return matched_df
