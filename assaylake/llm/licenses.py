"""Detect licence names and notices in documents using an inverted index of their rarest words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its words with the highest inverse document frequency (IDF), along with their offsets. In the
second pass, each index hit votes for a template start position, and candidates with enough votes
are verified against the template's key phrases. Neither pass shuffles any text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from assaylake.llm.license_templates import TEMPLATES, Template
from assaylake.llm.rows import pack_with_key, unpack
from assaylake.llm.words import (
    NOT_ALPHANUMERIC,
    SPAN_FIELDS,
    HashIndex,
    Texts,
    Words,
    iter_chunks,
    sanitise_text,
    to_struct_array,
    make_text_udf,
)

# Maximum shift from inserted or deleted words, as a fraction of the notice length.
_DRIFT_TOLERANCE = 0.25
_MATCH_SCHEMA = f"struct<label: string, template: string, score: double, {SPAN_FIELDS}>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    rare_words: int = 8,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``matches``, sorted ``labels`` and best ``score``.

    Words are runs of letters, digits and non-ASCII characters, with only A-Z lower-cased. Each
    match has a ``label``, ``template`` title, ``score``, ``first_word``, ``start`` and ``end``.
    Every occurrence of a name matches with score 1, even inside another match. A notice requires
    half its ``rare_words`` aligned, all its key phrases, and IDF coverage of ``min_score`` or more.

    Null or empty texts have no words or matches and score 0. Identical texts get identical results.
    """
    if not templates or rare_words < 1:
        raise ValueError("a scan needs at least one template and one rare word")
    template_hashes = [_hash_phrase(template.text) for template in templates]
    vocabulary = np.unique(np.concatenate(template_hashes))
    # Count templates as documents too, so words shared by many templates are not treated as rare.
    n_docs, doc_freqs = _count_document_frequencies(docs, vocabulary)
    doc_freqs = doc_freqs + sum(
        np.isin(vocabulary, hashes) for hashes in template_hashes
    )
    idf = np.log((n_docs + len(template_hashes) + 1) / doc_freqs)
    patterns = [
        _Pattern.of(
            template, hashes, idf[np.searchsorted(vocabulary, hashes)], rare_words
        )
        for template, hashes in zip(templates, template_hashes)
    ]
    result_schema = f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>"
    scan_udf = make_text_udf(_RareWordIndex(patterns, min_score).scan, result_schema)
    matches = col("found.matches")
    return unpack(
        pack_with_key(docs, found=scan_udf(col("text"))),
        n_words=col("found.n_words"),
        matches=matches,
        labels=distinct_labels(matches),
        score=coalesce(array_max(matches["score"]), lit(0.0)),
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels in an array of matches."""
    return sort_array(array_distinct(matches["label"]))


@dataclass(frozen=True)
class _Pattern:
    """A template compiled to word hashes. ``anchors`` holds the positions of its rarest words."""

    template: Template
    words: list[int]
    idf: np.ndarray
    key_phrases: list[bytes]
    anchors: np.ndarray
    min_votes: int
    drift: int

    @classmethod
    def of(
        cls, template: Template, words: np.ndarray, idf: np.ndarray, n_rare: int
    ) -> "_Pattern":
        first_positions = np.sort(np.unique(words, return_index=True)[1])
        anchors = first_positions[
            np.argsort(-idf[first_positions], kind="stable")[:n_rare]
        ]
        phrases = [
            _hash_phrase(phrase).tobytes()
            for phrase in template.key_phrases or [template.text]
        ]
        min_votes, drift = len(anchors), 0
        if template.key_phrases:
            min_votes = math.ceil(len(anchors) / 2)
            drift = math.ceil(len(words) * _DRIFT_TOLERANCE)
        return cls(template, words.tolist(), idf, phrases, anchors, min_votes, drift)

    def verify(self, window: np.ndarray) -> tuple[float, int, int]:
        """Align ``window`` and return its IDF coverage and first and last matched word offsets."""
        if not all(phrase in window.tobytes() for phrase in self.key_phrases):
            return -math.inf, 0, 0
        if not self.drift:
            return 1.0, 0, len(window) - 1
        matcher = SequenceMatcher(None, self.words, window.tolist(), autojunk=False)
        blocks = matcher.get_matching_blocks()[:-1]
        matched_idf = sum(
            self.idf[block.a : block.a + block.size].sum() for block in blocks
        )
        return (
            round(matched_idf / self.idf.sum(), 6),
            blocks[0].b,
            blocks[-1].b + blocks[-1].size - 1,
        )


class _RareWordIndex:
    """Inverted index from each rare word to the templates containing it and its offset in each."""

    def __init__(self, patterns: Sequence[_Pattern], min_score: float):
        self._patterns = patterns
        self._min_score = min_score
        anchors = [pattern.anchors for pattern in patterns]
        self._templates = np.repeat(np.arange(len(patterns)), list(map(len, anchors)))
        self._offsets = np.concatenate(anchors)
        rare_hashes = [
            np.array(pattern.words, np.uint64)[pattern.anchors] for pattern in patterns
        ]
        self._postings = HashIndex(np.concatenate(rare_hashes))

    def scan(self, chunk: pa.Array) -> pa.StructArray:
        words, hashes = _read(chunk)
        verified, next_start = [], {}
        for template_id, start, end in self._candidates(words, hashes):
            pattern = self._patterns[template_id]
            start = max(start, next_start.get(template_id, 0))
            score, first, last = pattern.verify(hashes[start:end])
            if score >= self._min_score:
                verified.append((start + first, start + last, template_id, score))
                next_start[template_id] = start + (last if pattern.drift else first) + 1
        verified.sort()
        first_words, last_words = (
            np.array([match[:2] for match in verified], np.int64).reshape(-1, 2).T
        )
        templates = [
            self._patterns[template_id].template for _, _, template_id, _ in verified
        ]
        matches = words.spans(
            first_words,
            last_words,
            label=pa.array([template.label for template in templates], pa.string()),
            template=pa.array([template.title for template in templates], pa.string()),
            score=pa.array([score for *_, score in verified], pa.float64()),
        )
        return to_struct_array(n_words=words.counts, matches=matches)

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(template_id, start, end)``, in order, for windows with enough anchor votes."""
        positions, postings = self._postings.find(hashes)
        template_ids = self._templates[postings]
        starts = positions - self._offsets[postings]
        order = np.lexsort([starts, template_ids])
        unique_ids, group_starts = np.unique(template_ids[order], return_index=True)
        for template_id, hits in zip(
            unique_ids.tolist(), np.split(order, group_starts[1:])
        ):
            pattern = self._patterns[template_id]
            implied_starts = starts[hits]
            cumulative_votes = np.searchsorted(
                implied_starts, implied_starts + pattern.drift, "right"
            )
            candidates = hits[
                cumulative_votes - np.arange(len(hits)) >= pattern.min_votes
            ]
            next_doc_ids = np.searchsorted(words.bounds, positions[candidates], "right")
            window_starts = np.maximum(
                starts[candidates] - pattern.drift, words.bounds[next_doc_ids - 1]
            )
            window_ends = starts[candidates] + len(pattern.words) + pattern.drift
            for start, end in zip(
                window_starts.tolist(),
                np.minimum(window_ends, words.bounds[next_doc_ids]).tolist(),
            ):
                yield template_id, start, end


def _read(chunk: pa.Array) -> tuple[Words, np.ndarray]:
    words = Texts.of(chunk).split(NOT_ALPHANUMERIC)
    return words, words.hashes(pc.ascii_lower)


def _hash_phrase(phrase: str) -> np.ndarray:
    _, hashes = _read(pa.array([phrase]))
    if not len(hashes):
        raise ValueError(f"{phrase!r} has no word")
    return hashes


def _count_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the total document count and the document frequency of each vocabulary word."""
    index = HashIndex(vocabulary)
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            words, hashes = _read(chunk)
            positions, word_ids = index.find(hashes)
            doc_word_keys = np.unique(
                np.searchsorted(words.bounds, positions, "right") * vocab_size
                + word_ids
            )
            counts += np.append(
                np.bincount(doc_word_keys % vocab_size, minlength=vocab_size),
                len(chunk),
            )
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    text_df = docs.select(sanitise_text(col("text")).alias("text"))
    totals = np.zeros(vocab_size + 1, np.int64)
    for word_id, n in (
        text_df.mapInArrow(count_partition, "word long, n long")
        .groupBy("word")
        .sum("n")
        .collect()
    ):
        totals[word_id] = n
    return totals[-1], totals[:-1]
