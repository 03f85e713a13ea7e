"""Language-agnostic document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from assaylake.llm.words import WHITE_SPACE, Texts, Words, concat_ranges

_PROSE_MARKS = ".,;:'\"-()"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": WHITE_SPACE,
    "prose_marks": _PROSE_MARKS,
    "symbols": "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 25
# Long texts naturally repeat most words, so count repeats within windows of this many words.
_WINDOW_SIZE = 512

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "short_words",
    "long_words",
    "words_opening_with_a_mark",
    "repeated_words",
    "commonest_word",
    "words_like_the_last",
    "repeated_word_pairs",
    "repeated_lines",
)


def compute_text_statistics(chunk: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text. Non-log values are ratios; empty text gives 0."""
    texts = Texts.of(chunk)
    words = texts.split(WHITE_SPACE)
    lines = texts.split("\n")
    n_bytes = np.diff(texts.bounds)
    n_words = words.counts.clip(1)
    text_indices = words.owners()
    lengths = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(chunk)) / n_words

    counts = {
        name: texts.count(texts.is_any_of(chars))
        for name, chars in _BYTE_CLASSES.items()
    }
    counts["white_space"] -= 1
    previous_ids = np.where(
        np.diff(text_indices, prepend=-1) == 0, np.roll(words.ids, 1), -1
    )
    bigram_ids = (previous_ids.astype(np.int64) + 1) * len(words.vocabulary) + words.ids
    word_repeats, top_repeats = _count_repeats(words, words.ids)
    stats = {name: count / n_bytes for name, count in counts.items()} | {
        "log_words": np.log1p(words.counts.clip(0, _WINDOW_SIZE)),
        "log_word_bytes": np.log1p(average_over_words(lengths)),
        "log_line_words": np.log1p(
            (words.counts / lines.counts.clip(1)).clip(0, _WINDOW_SIZE)
        ),
        "short_words": average_over_words(lengths <= _SHORT_WORD_BYTES),
        "long_words": average_over_words(lengths >= _LONG_WORD_BYTES),
        "words_opening_with_a_mark": average_over_words(
            texts.is_any_of(string.punctuation)[words.starts]
        ),
        "repeated_words": word_repeats / n_words,
        "commonest_word": top_repeats / n_words,
        "words_like_the_last": average_over_words(previous_ids == words.ids),
        "repeated_word_pairs": _count_repeats(words, bigram_ids)[0] / n_words,
        "repeated_lines": _count_repeats(lines, lines.ids)[0] / lines.counts.clip(1),
    }
    return np.stack([stats[name] for name in STATISTICS], axis=1)


def _count_repeats(words: Words, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of all ``ids`` and of the most frequent id in each window, summed per text."""
    is_window_start = concat_ranges(words.counts) % _WINDOW_SIZE == 0
    n_ids = int(ids.max(initial=0)) + 1
    keys, counts = np.unique(
        (np.cumsum(is_window_start) - 1) * n_ids + ids, return_counts=True
    )
    text_indices = words.owners()[is_window_start]
    window_offsets = np.searchsorted(keys, np.arange(len(text_indices)) * n_ids)
    by_window = (
        ufunc.reduceat(counts - 1, window_offsets) for ufunc in (np.add, np.maximum)
    )
    return tuple(
        np.bincount(text_indices, repeats, len(words.counts)) for repeats in by_window
    )
