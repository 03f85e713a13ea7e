"""Test every training-data query on sample, edge-case, and empty datasets.

The edge-case dataset exercises the code paths intended for large-scale data.
"""

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import duckdb
import pyarrow.parquet as pq
import pytest

from assaylake.llm import queries
from tests.expectations import group_rows
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    get_query_plan,
    read_table_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, make_edge_case_corpus, write_corpus

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def values(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def assert_same(rows, columns, expected):
    assert Counter(values(rows, *columns.split())) == Counter(expected)


def assert_matches_sql(rows, folder, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        assert_same_rows(rows, [dict(zip(columns, row)) for row in result.fetchall()])


def assert_held_out(rows, docs, fold, n_folds):
    def is_held_out(doc_id):
        return (
            None
            if doc_id is None
            else zlib.crc32(str(doc_id).encode()) % n_folds == fold
        )

    assert_same(
        rows, "doc_id held_out", [(d["doc_id"], is_held_out(d["doc_id"])) for d in docs]
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def page_main_text(rows, docs, folder):
    def extract_article(markup):
        article_html = "".join(
            re.findall(r"<article>(.*)</article>", markup or "", re.DOTALL)
        )
        blocks = (
            re.sub(r"<[^>]*>", "", block)
            for block in re.split(r"</?(?:p|h1)>", article_html)
        )
        texts = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n\n".join(filter(None, texts))
        return text, len(text)

    pages = values(read_table_rows(folder, "pages"), "page_id", "url", "html")
    expected = [
        (page_id, url, *extract_article(markup)) for page_id, url, markup in pages
    ]
    assert_same(rows, "page_id url text n_chars", expected)


def simhash_groups(rows, docs, folder):
    groups = brute_force.simhash_groups(values(docs, "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same(rows, "doc_id fingerprint component_id", expected)


def source_mix(rows, docs, folder):
    doc_sizes = [
        (doc["doc_id"], doc["source"], len(brute_force.split_words(doc["text"])))
        for doc in docs
    ]
    assert_same(rows, "doc_id source size", doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([5, 2, 1]),
        )
    )
    targets = brute_force.capped_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=0.501
        )
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert 0 <= row["taken"] <= 2 * row["size"]


def shuffled_shards(rows, docs, folder):
    encoded_docs = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    ]
    assert_same(rows, "doc_id size text_crc32 law grown_shard", expected)
    slots_per_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(8)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard)
    assert sum(map(len, slots_per_shard)) == len(rows)
    assert max(map(len, slots_per_shard)) - min(map(len, slots_per_shard)) <= 1


def quality_scores(rows, docs, folder):
    assert_held_out(rows, docs, 0, 5)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    labels = dict(values(read_table_rows(folder, "labels"), "doc_id", "quality"))
    eval_rows = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) in (0, 1)
    ]
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in eval_rows
    ) >= 0.9 * len(eval_rows)


def deduplicated_lines(rows, docs, folder):
    assert_matches_sql(rows, folder, queries.KEPT_LINES_SQL)


def benchmark_contamination(rows, docs, folder):
    benchmark_items = values(read_table_rows(folder, "benchmark"), "item_id", "text")
    doc_matches = [
        (doc["doc_id"], brute_force.find_fuzzy_matches(doc["text"], benchmark_items))
        for doc in docs
    ]
    expected = [
        (doc_id, bool(matches), min(matches.values(), default=None))
        for doc_id, matches in doc_matches
    ]
    assert_same(rows, "doc_id contaminated distance", expected)


def license_labels(rows, docs, folder):
    def match_base_phrases(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower_ascii(text)
        )
        matches = {
            position: label
            for phrase, label in (
                (phrase.split(), label) for phrase, label in BASE_PHRASES.items()
            )
            for position in range(len(words))
            if words[position : position + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )

    expected = [(doc["doc_id"], *match_base_phrases(doc["text"])) for doc in docs]
    assert_same(
        rows, "doc_id n_words n_base first_word last_word base_labels", expected
    )
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0


def embedding_groups(rows, docs, folder):
    assert_matches_sql(rows, folder, queries.LINKED_VECTORS_SQL)


def document_languages(rows, docs, folder):
    assert_held_out(rows, docs, 1, 3)
    non_alphabetic_ids = [
        (doc["doc_id"],) for doc in docs if not any(map(str.isalpha, doc["text"] or ""))
    ]
    assert_same(
        [row for row in rows if row["lang_pred"] == "und"], "doc_id", non_alphabetic_ids
    )
    docs_by_id = group_rows(docs, "doc_id")
    eval_rows = [row for row in rows if row["held_out"] and row["lang_pred"] != "und"]
    n_correct = sum(
        row["lang_pred"] == docs_by_id[row["doc_id"]][0]["lang"] for row in eval_rows
    )
    assert n_correct >= 0.9 * len(eval_rows)


CHECKS = {
    queries.page_main_text: page_main_text,
    queries.simhash_groups: simhash_groups,
    queries.source_mix: source_mix,
    queries.shuffled_shards: shuffled_shards,
    queries.quality_scores: quality_scores,
    queries.deduplicated_lines: deduplicated_lines,
    queries.benchmark_contamination: benchmark_contamination,
    queries.license_labels: license_labels,
    queries.embedding_groups: embedding_groups,
    queries.document_languages: document_languages,
}


@pytest.fixture(scope="module")
def setups(spark, crowded_spark, data_dir, tmp_path_factory):
    return {
        "sample": (spark, data_dir),
        "awkward": (
            crowded_spark,
            write_corpus(tmp_path_factory.mktemp("data"), make_edge_case_corpus()),
        ),
        "empty": (spark, write_corpus(tmp_path_factory.mktemp("data"), {})),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Submit the selected queries up front to run concurrently, since each leaves most cores idle."""

    def run_query(query, tables):
        result_df = query(*setups[tables])
        return result_df, collect_dicts(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", CHECKS)
def test_query(query, tables, setups, results):
    _, folder = setups[tables]
    result_df, rows = results[query, tables].result()
    CHECKS[query](rows, read_table_rows(folder, "documents"), folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
