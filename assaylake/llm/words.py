"""Vectorised word tokenisation with NumPy, for operators that process whole texts within tasks.

Each task processes its texts in chunks of about one megabyte. Texts are never split across chunks,
so task memory scales with the longest text rather than with the partition size.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(
    chr(code)
    for code in range(128)
    if chr(code) not in string.ascii_letters + string.digits
)
CHUNK_BYTES = 2**20

# UTF-8 lead bytes of U+3000 to U+9FFF: kana and ideographs, which are written without spaces.
_IDEOGRAPH_LEAD_BYTES = range(0xE3, 0xEA)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a ``kernel`` that maps a chunk of texts to one value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    udf = arrow_udf(apply_kernel, result_type)
    return lambda text: udf(sanitise_text(text))


def sanitise_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as the kernels expect."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` without splitting any text."""
    for batch in iter_batch_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes):
        yield texts[batch].cast(pa.string())


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield one or more consecutive slices, each within ``limit`` excluding its first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return starmap(slice, pairwise([0, *boundaries.tolist(), len(sizes)]))


@dataclass(frozen=True)
class Texts:
    """A UTF-8 buffer of newline-terminated texts. Text ``i`` starts at byte ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(texts, "", "\n")
        bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            terminated.buffers()[2][: bounds[-1]].to_pybytes() if len(texts) else b"",
            bounds,
        )

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def is_any_of(self, ascii_characters: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match any of ``ascii_characters``."""
        table = bytes(chr(code) in ascii_characters for code in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the containing text."""
        continuations = np.flatnonzero(self.codes >> 6 == 0b10)
        text_starts = self.bounds[np.searchsorted(self.bounds, offsets, "right") - 1]
        extra_bytes = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, text_starts
        )
        return offsets - text_starts - extra_bytes

    def split(self, separators: str, split_ideographs: bool = False) -> "Words":
        """Split the texts into words on ``separators``, which must be ASCII and include newline."""
        is_separator = self.is_any_of(separators)
        edges = np.flatnonzero(np.diff(is_separator, prepend=True))
        if split_ideographs:
            lead_offsets = np.flatnonzero(self.codes >= _IDEOGRAPH_LEAD_BYTES.start)
            lead_offsets = lead_offsets[
                self.codes[lead_offsets] < _IDEOGRAPH_LEAD_BYTES.stop
            ]
            splits = np.union1d(lead_offsets, lead_offsets + 3)
            splits = splits[~is_separator[splits] & ~is_separator[splits - 1]]
            edges = np.sort(np.concatenate([edges, splits, splits]), kind="stable")
        starts, ends = edges[::2], edges[1::2]
        word_bytes = pa.py_buffer(self.data.translate(None, separators.encode()))
        offsets = pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(starts), offsets, word_bytes
        ).dictionary_encode()
        bounds = np.searchsorted(starts, self.bounds)
        return Words(
            self, words.dictionary, words.indices.to_numpy(), starts, ends, bounds
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Word ``j`` is ``vocabulary[ids[j]]`` and spans bytes ``starts[j]:ends[j]``. Text ``i`` contains
    words ``bounds[i]:bounds[i + 1]``.
    """

    texts: Texts
    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, normalise: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return a 64-bit hash of each word, normalising each distinct word only once."""
        return hash_words(normalise(self.vocabulary))[self.ids]

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray, **fields
    ) -> pa.ListArray:
        """Build a list of spans per text from sorted first and last word indices.

        Each span has ``fields``, its ``first_word`` index, and its ``start`` and ``end`` in code
        points. Positions are 0-based within the text, and ``end`` is exclusive.
        """
        text_indices = np.searchsorted(self.bounds, first_words, "right") - 1
        spans = to_struct_array(
            **fields,
            first_word=first_words - self.bounds[text_indices],
            start=self.texts.code_points(self.starts[first_words]),
            end=self.texts.code_points(self.ends[last_words]),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(first_words, self.bounds), spans
        )


SPAN_FIELDS = "first_word: bigint, start: bigint, `end`: bigint"


class HashIndex:
    """Index of entries by 64-bit hash, with a sparse bitmap prefilter that rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._order]
        n_bits = max(16, len(hashes).bit_length() + 4)
        self._shift = np.uint64(64 - n_bits)
        self._sieve = np.zeros(2**n_bits, bool)
        self._sieve[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and entry indices of all matching pairs."""
        return self._pairs(*self._ranges(probes))

    def find_in_batches(
        self, probes: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``find``, but yield about ``batch_size`` pairs at once, for many-to-many matches."""
        probe_indices, starts, counts = self._ranges(probes)
        for batch in iter_batch_slices(counts, batch_size):
            yield self._pairs(probe_indices[batch], starts[batch], counts[batch])

    def _ranges(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probe_indices = np.flatnonzero(
            self._sieve[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._hashes, probes[probe_indices])
        return (
            probe_indices,
            starts,
            np.searchsorted(self._hashes, probes[probe_indices], "right") - starts,
        )

    def _pairs(
        self, probe_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.repeat(probe_indices, counts),
            self._order[np.repeat(starts, counts) + concat_ranges(counts)],
        )


def hash_words(words: pa.Array) -> np.ndarray:
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(words))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, e.g. ``[2, 3]`` gives ``[0, 2, 5]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each length, e.g. ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
