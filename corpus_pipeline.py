"""Build shuffled training shards from raw documents.

    spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER

The data folder contains ``documents``, quality ``labels`` for a subset of them, and the
``benchmark`` to exclude from the corpus. Each stage reads the previous stage's full output from
Parquet in the shared folder, so losing an executor never recomputes earlier stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from assaylake.llm import queries
from assaylake.llm.decontamination import drop_contaminated
from assaylake.llm.quality import drop_low_quality
from assaylake.llm.sharding import save_shards, shuffle_into_shards
from assaylake.llm.simhash import drop_near_duplicates
from assaylake.scratch import Staged, new_folder, scratch_scope
from assaylake.session import create_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``."""
    model = queries.train_standard_quality_model(
        docs, queries.load(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model, queries.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a ``benchmark`` item."""
    return drop_contaminated(docs, queries.load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights."""
    return queries.build_standard_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents and assign each a shard and a position within it."""
    return shuffle_into_shards(docs, queries.N_SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Write shards to a new folder (in the shared folder by default) and return their rows."""
    output = output or new_folder(spark, "corpus")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_scope(spark):
        docs, previous_staged = queries.load(spark, sf_dir, "documents"), None
        for _, stage in intermediate_stages:
            staged = Staged(stage(spark, docs, sf_dir))
            if previous_staged:
                previous_staged.discard()
            docs, previous_staged = staged.rows, staged
        return save_shards(final_stage(spark, docs, sf_dir), output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to shuffled training shards."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument(
        "output", help="a folder for the shards, which must not exist yet"
    )
    arguments = parser.parse_args()
    run(create_session(), arguments.data, arguments.output)
