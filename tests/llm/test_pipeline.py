"""Test that pipeline stages produce the expected rows and preserve unrelated columns."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from assaylake.functions.names import column_named
from assaylake.llm.decontamination import match_benchmark
from assaylake.llm.embedding_dedup import find_near_duplicate_vectors
from assaylake.llm.html_extraction import extract_text, train_extractor
from assaylake.llm.language_id import identify_languages, train_language_model
from assaylake.llm.licenses import scan_licenses
from assaylake.llm.line_dedup import drop_repeated_lines
from assaylake.llm.queries import load
from assaylake.llm.simhash import find_near_duplicate_groups
from assaylake.scratch import Staged
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_corpus, write_corpus

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "key row node rank copy count n_rows size bucket label found line lines lost position matches "
    "score Shard slot least scope cell weight n_words source_no start _salt _rank a.b"
).split()


def add_extra_columns(df):
    extra_columns = [
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.select(
        "*", *extra_columns, create_map(lit("k"), lit(1)).alias("settings")
    )


def assert_extra_columns_preserved(df, replaced=()):
    names = [name for name in CONFLICTING_COLUMNS if name.lower() not in replaced]
    assert set(collect_sorted_tuples(df, *map(column_named, names))) == {tuple(names)}
    assert len({name.lower() for name in df.columns}) == len(df.columns)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("data"), make_edge_case_corpus())


@pytest.fixture(scope="module")
def runs(spark, crowded_spark, corpus, tmp_path_factory):
    """Start the stage-by-stage and end-to-end runs concurrently and yield their futures."""

    def run_stages():
        outputs = [add_extra_columns(load(spark, corpus, "documents"))]
        for _, stage in corpus_pipeline.STAGES:
            outputs.append(Staged(stage(spark, outputs[-1], corpus)).rows)
        return outputs

    empty_corpus = write_corpus(tmp_path_factory.mktemp("data"), {})
    with ThreadPoolExecutor(4) as pool:
        yield {
            "stages": pool.submit(run_stages),
            "plain": pool.submit(corpus_pipeline.run, spark, corpus),
            "crowded": pool.submit(corpus_pipeline.run, crowded_spark, corpus),
            "empty": pool.submit(corpus_pipeline.run, spark, empty_corpus),
        }


def test_each_stage_transforms_previous_stage_output(runs):
    outputs = runs["stages"].result()
    raw, filtered, deduped, clean, mixed, sharded = (
        collect_sorted_tuples(df, "doc_id", "text") for df in outputs
    )

    retained_ids = {doc_id for doc_id, _ in filtered}
    assert set(range(60)) <= retained_ids and not retained_ids & set(range(60, 90))
    assert not Counter(filtered) - Counter(raw)

    ranked = sorted(filtered, key=lambda doc: (doc[0] is None, doc[0] or 0))
    groups = brute_force.simhash_groups(
        [(rank, text) for rank, (_, text) in enumerate(ranked)]
    )
    assert Counter(deduped) == Counter(
        ranked[rank] for rank, _, min_rank in groups if rank == min_rank
    )

    benchmark_items = make_edge_case_corpus()["benchmark"]
    assert clean == [
        doc
        for doc in deduped
        if not brute_force.find_fuzzy_matches(doc[1], benchmark_items)
    ]
    assert len(clean) < len(deduped) < len(filtered)

    assert set(mixed) <= set(clean) and max(Counter(mixed).values()) == 2
    assert sharded == mixed


def test_stages_preserve_input_columns(runs):
    raw_df, *intermediate_dfs, sharded_df = runs["stages"].result()
    for df in intermediate_dfs:
        assert df.dtypes == raw_df.dtypes
        assert_extra_columns_preserved(df)
    assert_extra_columns_preserved(sharded_df, replaced=["shard", "slot"])


def test_pipeline_output_is_consistent_across_code_paths(runs):
    default_df, large_scale_df, empty_df = (
        runs[name].result() for name in ("plain", "crowded", "empty")
    )
    assert collect_sorted_tuples(default_df) == collect_sorted_tuples(large_scale_df)
    assert {row["shard"] for row in collect_dicts(default_df)} == set(range(8))
    assert (empty_df.dtypes, empty_df.count()) == (default_df.dtypes, 0)


def test_operators_overwrite_only_their_output_columns(spark, corpus):
    docs, pages = (
        add_extra_columns(load(spark, corpus, name)) for name in ("documents", "pages")
    )
    benchmark = add_extra_columns(load(spark, corpus, "benchmark"))
    assert_extra_columns_preserved(drop_repeated_lines(docs))
    assert_extra_columns_preserved(match_benchmark(docs, benchmark), ["matches"])
    assert_extra_columns_preserved(scan_licenses(docs), ["n_words", "matches", "score"])
    assert_extra_columns_preserved(
        identify_languages(docs, train_language_model(docs)), ["score"]
    )
    assert_extra_columns_preserved(
        extract_text(pages, train_extractor(pages, n_practice_pages=5))
    )


def test_grouping_operators_ignore_other_columns(spark, corpus):
    docs, vectors = (load(spark, corpus, name) for name in ("documents", "embeddings"))
    assert (
        len(collect_dicts(find_near_duplicate_groups(add_extra_columns(docs))))
        == docs.count()
    )
    assert (
        len(collect_dicts(find_near_duplicate_vectors(add_extra_columns(vectors))))
        == vectors.count()
    )
