"""Identify languages at word and document level, including in code-switched text.

A conditional random field (CRF) labels each word from its prefixes, suffixes, character n-grams
and membership in each language's lexicon of frequent words. It learns separate transition weights
within sentences, between sentences and between lines. A document's language is the one with the
highest forward-backward marginal probability summed over its words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, xxhash64

from assaylake.llm.crf import START, Crf, Features, fit_crf
from assaylake.llm.rows import pack_with_key, unpack
from assaylake.llm.sampling import collect_training_sample
from assaylake.llm.words import (
    CHUNK_BYTES,
    SPAN_FIELDS,
    WHITE_SPACE,
    Texts,
    sanitise_text,
    to_struct_array,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_IN_SENTENCE, _NEW_SENTENCE, _NEW_LINE = _EDGE_KINDS = range(START + 1, START + 4)
# Probability that training text switches passage, indexed by edge kind (START first).
_SPLICE_RATES = np.array([1.0, 0.01, 0.15, 0.5])
_SENTENCE_ENDS = list(b".!?")
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
_LEXICON_SIZE = 200
_RESULT_SCHEMA = f"struct<lang: string, score: double, spans: array<struct<lang: string, {SPAN_FIELDS}>>>"


class _WordSequence:
    """The words in a chunk of texts, normalised to lower-case letters. Skips words with none."""

    def __init__(self, chunk: pa.Array):
        texts = Texts.of(chunk)
        self.words = words = texts.split(WHITE_SPACE)
        letters = pc.replace_substring_regex(
            words.vocabulary, r"^\PL+|[^\pL\pM]\PL*", ""
        )
        forms = pc.utf8_lower(letters).dictionary_encode()
        self.forms = forms.dictionary
        self.places = np.flatnonzero(pc.binary_length(letters).to_numpy()[words.ids])
        self.form_ids = forms.indices.to_numpy()[words.ids[self.places]]
        self.owners = words.owners()[self.places]

        # Count breaks cumulatively so that those next to skipped words are not lost.
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(texts.codes == ord("\n"))
        )
        line_ids = np.cumsum(np.bincount(line_starts, minlength=len(words.ids)))
        ends_sentence = np.isin(texts.codes[words.ends - 1], _SENTENCE_ENDS)
        sentence_ids = np.cumsum(ends_sentence) - ends_sentence
        segment_ids = self.owners, line_ids[self.places], sentence_ids[self.places]
        breaks = [np.diff(ids, prepend=-1) > 0 for ids in segment_ids]
        self.edges = np.select(breaks, [START, _NEW_LINE, _NEW_SENTENCE], _IN_SENTENCE)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    crf: Crf

    def identify(self, chunk: pa.Array) -> pa.StructArray:
        sequence = _WordSequence(chunk)
        features = _extract_features(sequence.forms, sequence.form_ids, self.lexicons)
        marginals = self.crf.marginals(features, sequence.edges)
        totals = np.stack(
            [np.bincount(sequence.owners, probs, len(chunk)) for probs in marginals.T]
        )
        n_words = np.bincount(sequence.owners, minlength=len(chunk))
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        pred_ids = np.where(n_words > 0, totals.argmax(axis=0), len(self.languages))
        scores = np.where(
            pred_ids < len(self.languages), totals.max(axis=0) / n_words.clip(1), 0
        )

        labels = marginals.argmax(axis=1)
        starts_span = (sequence.edges == START) | (np.diff(labels, prepend=-1) != 0)
        first_words = sequence.places[starts_span]
        last_words = sequence.places[np.roll(starts_span, -1)]
        spans = sequence.words.spans(
            first_words, last_words, lang=lang_codes.take(labels[starts_span])
        )
        return to_struct_array(
            lang=lang_codes.take(pred_ids), score=scores.round(6), spans=spans
        )


def train_language_model(
    docs: DataFrame,
    max_documents: int = 2000,
    words_per_language: int = 12_000,
    iterations: int = 40,
    seed: int = 0,
    passage_length: int = 2000,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``max_documents`` rows, balanced by language.

    Each document contributes up to ``passage_length`` code points, starting at a seeded offset.
    Documents have one label each, so code-switched text is synthesised by splicing word spans,
    about ``words_per_language`` words per language. Rows with a null ``lang`` or no letters are
    ignored, and duplicates count once. If no rows remain, the model has no languages.
    """
    text = sanitise_text(col("text"))
    max_offset = greatest(length(text) - passage_length, lit(0))
    start = pmod(xxhash64(lit(seed), text), max_offset + 1).cast("int") + 1
    passage = text.substr(start, lit(passage_length)).alias("text")
    valid_df = docs.filter(col("lang").isNotNull() & text.rlike(r"\p{L}"))
    labelled_df = valid_df.select(col("lang").cast("string"), "text")
    sample = collect_training_sample(
        labelled_df, max_documents, balance="lang", columns=["lang", passage]
    )

    sequence = _WordSequence(sample["text"].combine_chunks().cast(pa.string()))
    word_languages = np.array(sample["lang"].to_pylist(), str)[sequence.owners]
    languages, labels = np.unique(word_languages, return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"a model takes at most {MAX_LANGUAGES} languages, not {len(languages)}"
        )
    if not len(languages):
        return LanguageModel(
            (), (), Crf(np.zeros((1, 2**_HASH_BITS)), np.zeros((4, 1, 1)))
        )

    lexicons = tuple(
        _most_frequent_forms(sequence, labels == label)
        for label in range(len(languages))
    )
    order = _splice(
        sequence.edges, labels, words_per_language, np.random.default_rng(seed)
    )
    used_form_ids, form_ids = np.unique(sequence.form_ids[order], return_inverse=True)
    crf = fit_crf(
        _extract_features(sequence.forms.take(used_form_ids), form_ids, lexicons),
        np.concatenate([[START], sequence.edges[order[1:]]]),
        labels[order],
        n_features=2**_HASH_BITS + len(lexicons),
        n_labels=len(languages),
        n_edge_kinds=_EDGE_KINDS.stop,
        l2=1.0,
        iterations=iterations,
    )
    return LanguageModel(tuple(languages.tolist()), lexicons, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the single-language ``lang_spans`` to each document.

    The score is the expected fraction of words in the predicted language. Ties are broken
    alphabetically. Texts that are null or have no letters get 'und' and 0, as do all texts if the
    model has no languages. Each text is processed independently and in full, without a shuffle.
    """
    chunk_bytes = CHUNK_BYTES // (len(model.languages) // 8 + 1)
    result = col("found")
    labelled_df = pack_with_key(
        docs,
        found=make_text_udf(model.identify, _RESULT_SCHEMA, chunk_bytes)(col("text")),
    )
    return unpack(
        labelled_df, lang_pred=result.lang, score=result.score, lang_spans=result.spans
    )


def _extract_features(
    forms: pa.Array, form_ids: np.ndarray, lexicons: Sequence[pa.Array]
) -> Features:
    """Build hashed n-gram and lexicon features. Padding with ``<`` and ``>`` captures affixes."""
    padded = pc.binary_join_element_wise("<", forms, ">", "")
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    char_form_ids = np.repeat(np.arange(len(forms)), pc.utf8_length(padded).to_numpy())
    feature_ids = []
    set_ids = []
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[offset:]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        within_form = char_form_ids[offset:] == char_form_ids[: len(ngram_hashes)]
        feature_ids.append(
            (ngram_hashes[within_form] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        )
        set_ids.append(char_form_ids[offset:][within_form])
    for lexicon_id, lexicon in enumerate(lexicons):
        set_ids.append(
            np.flatnonzero(pc.is_in(forms, lexicon).to_numpy(zero_copy_only=False))
        )
        feature_ids.append(np.full(len(set_ids[-1]), 2**_HASH_BITS + lexicon_id))
    return Features(
        np.concatenate(feature_ids), np.concatenate(set_ids), len(forms), form_ids
    )


def _most_frequent_forms(sequence: _WordSequence, mask: np.ndarray) -> pa.Array:
    # Drop forms seen once, or the model would learn that a lexicon covers its whole language.
    counts = np.bincount(sequence.form_ids[mask])
    top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
    return sequence.forms.take(top_ids[counts[top_ids] > 1])


def _splice(
    edges: np.ndarray,
    labels: np.ndarray,
    words_per_language: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return word indices after splitting into spans, shuffling and capping words per language."""
    split_points = np.flatnonzero(rng.random(len(edges)) < _SPLICE_RATES[edges])
    spans = np.split(np.arange(len(edges)), split_points[1:])
    selected = []
    n_words = np.zeros(labels.max() + 1, np.int64)
    for span in (spans[index] for index in rng.permutation(len(spans))):
        if n_words[labels[span[0]]] < words_per_language:
            n_words[labels[span[0]]] += len(span)
            selected.append(span)
    return np.concatenate(selected)
