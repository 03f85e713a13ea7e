"""Test that mixing and sharding are lossless, well randomized, and independent of input partitioning."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, when

from assaylake.llm.mix_schedule import SHARDS_PER_RUN, Schedule, allocate_budget
from assaylake.llm.mixing import Mix
from assaylake.llm.randomness import fisher_yates, permute_indexes
from assaylake.llm.rows import COPIES_PER_RUN
from assaylake.llm.sharding import save_shards, shuffle_into_shards
from tests.expectations import group_rows
from tests.helpers import collect_dicts, make_df, get_query_plan, collect_sorted_tuples
from tests.llm.corpus import DOCS_SCHEMA

SETTINGS = {"share": 1.0, "max_epochs": 2.5, "block_length": 16, "blocks_per_shard": 5}
WEIGHTS = {"a": 1, "b": 3, None: 50}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_indexes_is_bijective_and_depends_on_key(size):
    permutations = [
        permute_indexes(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or (permutations[0] != permutations[1]).any()


def test_fisher_yates_permutations_are_uniform():
    permutation_counts = Counter(
        tuple(fisher_yates(3, seed)) for seed in range(-1500, 1500)
    )
    assert len(permutation_counts) == 6 and all(
        420 < count < 580 for count in permutation_counts.values()
    )


def test_allocate_budget_redistributes_shortfall_of_capped_sources():
    assert allocate_budget([10, 40, 1000, 5], [5, 2, 1, 0], 200, 2) == [20, 80, 100, 0]
    assert allocate_budget([10, 0], [1, 1], 200, 2) == [20, 0]


def test_schedule_has_multinomial_variance_and_exact_totals(spark):
    sizes = np.array([200_000, 40_003, 0])
    targets = np.array([120_001, 80_006, 0])
    slots = collect_dicts(Schedule(sizes, targets, 10, 100, seed=0).slots(spark))
    shards = [shard for _, shard in sorted(group_rows(slots, "shard").items())]
    assert len(shards) > 3 * SHARDS_PER_RUN
    assert all(
        sorted(slot["slot"] for slot in shard) == list(range(100))
        for shard in shards[:-1]
    )
    counts = [sum(slot["source_no"] == 0 for slot in shard) for shard in shards[:-1]]
    assert np.std(counts) == pytest.approx(np.sqrt(100 * 0.6 * 0.4), rel=0.25)
    for source, source_slots in group_rows(slots, "source_no").items():
        assert sum(slot["length"] for slot in source_slots) == targets[source]
        assert len({(slot["epoch"], slot["block"]) for slot in source_slots}) == len(
            source_slots
        )


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents in which each word encodes its document ID and position."""
    sources = ["a"] * 4 + ["b"] * 3 + ["unweighted"] * 2 + [None]
    texts = [
        " ".join(f"{n}.{position}" for position in range(n * 7 % 41))
        for n in range(400)
    ]
    rows = [(doc_id, text, sources[doc_id % 10]) for doc_id, text in enumerate(texts)]
    return make_df(spark, f"{DOCS_SCHEMA}, source string", rows)


@pytest.fixture(scope="module")
def mix(docs):
    return Mix(docs, WEIGHTS, **SETTINGS)


def test_block_tokens_match_spans(mix):
    blocks = collect_dicts(mix.blocks())
    expected_tokens = {}
    for span in collect_dicts(mix.spans()):
        word_range = range(span["first_word"], span["first_word"] + span["n_words"])
        tokens = expected_tokens.setdefault((span["shard"], span["slot"]), [])
        tokens += [f"{span['doc_id']}.{position}" for position in word_range]
    assert len(blocks) == len(expected_tokens)
    for block in blocks:
        assert sorted(block["tokens"]) == sorted(
            expected_tokens[block["shard"], block["slot"]]
        )
        positions = [int(token.split(".")[1]) for token in block["tokens"]]
        assert all(
            current in (0, previous + 1)
            for previous, current in zip(positions, positions[1:])
        )

    targets = dict(collect_sorted_tuples(mix.sources, "source", "target"))
    assert targets.pop("unweighted") == 0
    for source, target in targets.items():
        source_blocks = [block for block in blocks if block["source"] == source]
        assert sum(len(block["tokens"]) for block in source_blocks) == round(target)
        partial_block_epochs = [
            block["epoch"] for block in source_blocks if len(block["tokens"]) != 16
        ]
        assert len(partial_block_epochs) == len(set(partial_block_epochs))


def test_document_sampling_approximates_source_targets(docs, mix):
    sampled = collect_sorted_tuples(mix.documents())
    assert (
        set(sampled) <= set(collect_sorted_tuples(docs))
        and max(Counter(sampled).values()) == 3
    )
    for source, target in collect_sorted_tuples(mix.sources, "source", "target"):
        n_words = sum(
            len(text.split()) for _, text, doc_source in sampled if doc_source == source
        )
        assert abs(n_words - round(target)) <= 20


@pytest.mark.parametrize("share", [0.3, 1.0, 1.7])
def test_document_sampling_meets_target_with_skewed_lengths(spark, share):
    sizes = [2000] * 6 + [10] * 3000
    rows = [(doc_id, "word " * size, "a") for doc_id, size in enumerate(sizes)]
    rows += [(None, "word " * 10, "a")] * 50 + [(-1, None, "a"), (-2, "", "wordless")]
    docs = make_df(spark, f"{DOCS_SCHEMA}, source string", rows)
    mix = Mix(docs, {"a": 1, "wordless": 1}, share, max_epochs=2, block_length=16)
    sampled = collect_sorted_tuples(mix.documents(), "doc_id", "text")
    assert abs(sum(len(text.split()) for _, text in sampled) - share * 42_500) <= 5
    sample_counts = Counter(doc_id for doc_id, _ in sampled)
    assert {sample_counts[doc_id] for doc_id in range(len(sizes))} == {
        np.floor(share),
        np.ceil(share),
    }


def test_document_and_block_sampling_match_for_block_sized_documents(spark):
    rows = [(doc_id, "word " * 16, "a") for doc_id in range(200)]
    mix = Mix(
        make_df(spark, f"{DOCS_SCHEMA}, source string", rows),
        {"a": 1},
        1.25,
        2,
        block_length=16,
    )
    assert collect_sorted_tuples(mix.documents(), "doc_id") == collect_sorted_tuples(
        mix.spans(), "doc_id"
    )


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    spans = collect_sorted_tuples(mix.spans())
    assert (
        collect_sorted_tuples(Mix(docs.repartition(5), WEIGHTS, **SETTINGS).spans())
        == spans
    )
    assert (
        collect_sorted_tuples(Mix(docs, WEIGHTS, **SETTINGS, seed=1).spans()) != spans
    )


def test_shards_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(0, 3001, 1, 2)
    assignments = collect_sorted_tuples(
        shuffle_into_shards(df, 3), "shard", "slot", "id"
    )
    assert Counter(shard for shard, *_ in assignments) == {0: 1001, 1: 1000, 2: 1000}
    assert abs(np.corrcoef(range(3001), [row[2] for row in assignments])[0, 1]) < 0.06
    assert (
        collect_sorted_tuples(
            shuffle_into_shards(df.repartition(7), 3), "shard", "slot", "id"
        )
        == assignments
    )
    assert (
        collect_sorted_tuples(shuffle_into_shards(df, 3, seed=1), "shard", "slot", "id")
        != assignments
    )


def test_rows_are_shuffled_once(spark):
    plan = get_query_plan(shuffle_into_shards(spark.range(100), 2))
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1


def test_duplicate_rows_are_shuffled_uniformly(spark):
    n_rows = 4 * COPIES_PER_RUN
    df = spark.range(n_rows).select(when(col("id") % 2 == 0, col("id")).alias("id"))
    assignments = collect_sorted_tuples(
        shuffle_into_shards(df, 1, bucket_bytes=4000), "slot", "id"
    )
    assert [slot for slot, _ in assignments] == list(range(n_rows))
    null_fractions = (
        np.array([value is None for _, value in assignments])
        .reshape(16, -1)
        .mean(axis=1)
    )
    assert null_fractions.mean() == 0.5 and null_fractions == pytest.approx(
        0.5, abs=0.07
    )


def test_save_shards_writes_in_slot_order_and_does_not_overwrite(spark, folder):
    rows = [(doc_id, str(doc_id)) for doc_id in range(200)] + [(None, "7"), (7, None)]
    sharded_df = shuffle_into_shards(make_df(spark, DOCS_SCHEMA, rows), 2)
    path = f"{folder}/shards"
    assert Counter(
        collect_sorted_tuples(save_shards(sharded_df, path), "doc_id", "text")
    ) == Counter(rows)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in Path(path).glob("*/part*")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)
    with pytest.raises(AnalysisException):
        save_shards(sharded_df, path)
