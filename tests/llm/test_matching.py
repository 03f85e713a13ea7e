"""Tests for decontamination, license detection and line deduplication on synthetic texts."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import decontamination
from assaylake.llm.decontamination import (
    closest_end,
    drop_contaminated,
    match_benchmark,
)
from assaylake.llm.license_templates import NOTICES, TEMPLATES, Template
from assaylake.llm.licenses import scan_licenses
from assaylake.llm.line_dedup import drop_repeated_lines
from tests.helpers import (
    make_arrow_table,
    collect_dicts,
    make_df,
    get_query_plan,
    collect_sorted_tuples,
)
from tests.llm import brute_force
from tests.llm.corpus import DOCS_SCHEMA, SCHEMAS, prose

LETTERS = st.integers(0, 3)
PHRASES = st.text("abcde", min_size=7, max_size=30).map(" ".join)


def make_docs_df(spark, texts, schema=DOCS_SCHEMA):
    return make_df(spark, schema, list(enumerate(texts))).coalesce(1)


def collect_sorted_docs(df):
    return sorted(collect_dicts(df), key=lambda row: row["doc_id"])


def passages(row):
    return [row["text"][match["start"] : match["end"]] for match in row["matches"]]


@given(st.lists(LETTERS, min_size=1, max_size=90), st.lists(LETTERS, max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    distances = brute_force.substring_edit_distances(pattern, text)
    assert closest_end(pattern, text) == (distances.min(), distances.argmin())


@pytest.mark.parametrize(
    ("rate", "block_bytes"), [(0, 10**6), (0.2, 10**6), (0.35, 1000)]
)
def test_finds_exactly_the_passages_within_edit_limit(spark, rate, block_bytes):
    rng = random.Random(0)
    items = [prose(i, rng.randint(6, 80)) for i in range(10)]
    texts = []
    for i in range(150):
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, len(words) // 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        texts.append(" ".join([prose(-i, i % 3 * 9), *words, prose(0.5, i % 2 * 9)]))

    benchmark_df = make_docs_df(spark, items, SCHEMAS["benchmark"])
    result_df = match_benchmark(
        make_docs_df(spark, texts), benchmark_df, rate, block_bytes=block_bytes
    )
    expected = [
        brute_force.find_fuzzy_matches(text, enumerate(items), rate) for text in texts
    ]
    assert 0 < sum(map(bool, expected)) < len(texts)
    for row, expected_distances in zip(collect_sorted_docs(result_df), expected):
        assert {
            match["item_id"]: match["distance"] for match in row["matches"][::-1]
        } == expected_distances


def test_match_offsets_locate_passage_regardless_of_case_and_punctuation(spark):
    items = [
        "Which río runs past the old mill, and who's its warden?",
        "老磨坊旁边的那条河叫什么名字",
    ]
    quote = "WHICH RÍO — runs past\nthe new mill and who’s its warden"
    texts = [f"Ünrelated. «{quote}» {prose(1, 50)} {quote}!", f"请问{items[1]}呢"]
    texts += ["Which río runs past the old", "mill, and who's its warden?"]
    docs_df = make_docs_df(spark, texts)
    benchmark_df = make_docs_df(spark, items, SCHEMAS["benchmark"])

    results = collect_sorted_docs(match_benchmark(docs_df, benchmark_df))
    assert list(map(passages, results)) == [[quote, quote], [items[1]], [], []]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_tuples(clean_df) == [(2, texts[2]), (3, texts[3])]
    assert "Exchange" not in get_query_plan(clean_df)


def test_common_phrase_does_not_trigger_verification_of_every_item(monkeypatch):
    common_phrase = "Which of the following statements is true?"
    items = [f"{common_phrase} {prose(i, 30)}" for i in range(1000)]
    texts = [
        f"{prose(-i, 40)} {common_phrase} {prose(i + 0.5, 40)}" for i in range(1, 50)
    ]
    index = decontamination._BenchmarkIndex(
        pa.table({"item_id": range(1000), "text": items}), 0.2, 8
    )
    closest_end_spy = Mock(wraps=closest_end)
    monkeypatch.setattr(decontamination, "closest_end", closest_end_spy)

    *clean, contaminated = index.match(
        pa.array([*texts, f"{common_phrase} " * 300, items[7]])
    ).to_pylist()
    assert not any(clean) and [match["item_id"] for match in contaminated] == [7]
    assert closest_end_spy.call_count < 50


@settings(deadline=None)
@given(st.lists(PHRASES, max_size=4), st.lists(PHRASES, max_size=4))
def test_prefilter_has_no_false_negatives_on_small_vocabulary(items, texts):
    table = make_arrow_table(SCHEMAS["benchmark"], list(enumerate(items)))
    results = decontamination._BenchmarkIndex(table, 0.4, 8).match(
        pa.array(texts, pa.string())
    )
    for text, matches in zip(texts, results.to_pylist(), strict=True):
        by_distance_desc = sorted(matches, key=lambda match: -match["distance"])
        min_distances = {
            match["item_id"]: match["distance"] for match in by_distance_desc
        }
        assert min_distances == brute_force.find_fuzzy_matches(
            text, enumerate(items), 0.4
        )


def test_each_license_template_matches_all_occurrences(spark):
    texts = [f"Über {template.text}\n{template.text.upper()}" for template in TEMPLATES]
    for row, template in zip(
        collect_sorted_docs(scan_licenses(make_docs_df(spark, texts))), TEMPLATES
    ):
        template_matches = [
            match for match in row["matches"] if match["template"] == template.title
        ]
        assert [match["score"] for match in template_matches] == [1, 1]
        assert (template_matches[0]["first_word"], template_matches[0]["start"]) == (
            1,
            5,
        )


def test_license_matching_tolerates_edits_only_outside_key_phrases(spark):
    mit, lgpl = (
        next(t.text for t in NOTICES if t.label == label) for label in ("mit", "lgpl")
    )
    texts = [
        mit.replace("any person", "every person or company").replace("merge, ", ""),
        mit.replace("is hereby granted", "is hereby not granted"),
        "Permission is hereby granted to park here without restriction.",
        lgpl,
        "the apache",
        "license of the mit licensee",
    ]
    results = collect_sorted_docs(scan_licenses(make_docs_df(spark, texts)))
    assert [row["labels"] for row in results] == [["mit"], [], [], ["lgpl"], [], []]
    assert 0.7 < results[0]["score"] < 1


def test_custom_templates_replace_defaults_and_allow_overlapping_matches(spark):
    docs_df = make_docs_df(spark, ["Do do-DO. MIT License"])
    (row,) = collect_dicts(scan_licenses(docs_df, [Template("own", "do do")]))
    assert (row["labels"], passages(row)) == (["own"], ["Do do", "do-DO"])


def test_line_dedup_keeps_shared_line_only_in_last_document(spark):
    shared_line = "Twenty code points é"
    short_line = "Nineteen code point"
    rare_line = "Only in two documents"
    rows = [
        (
            1,
            f"a\n{shared_line}\n{short_line}\n\n{rare_line}\n{rare_line}\n\t{shared_line.lower()} ",
        ),
        (2, shared_line),
        (2, f"{rare_line}\n{short_line}"),
        (3, f"{shared_line}\n{short_line}\n{shared_line}\n"),
        (4, None),
    ]
    deduped_df = drop_repeated_lines(make_df(spark, DOCS_SCHEMA, rows))
    assert collect_sorted_tuples(deduped_df) == [
        (1, f"a\n{short_line}\n\n{rare_line}\n{rare_line}", 7, 2),
        (2, "", 1, 1),
        (*rows[2], 2, 0),
        (*rows[3], 4, 0),
        (4, "", 1, 0),
    ]
    assert "Python" not in get_query_plan(deduped_df)
