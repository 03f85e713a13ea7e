"""Predefined queries that run the training-data operators on full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).
Where a query can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from assaylake.llm.decontamination import match_benchmark
from assaylake.llm.embedding_dedup import find_near_duplicate_vectors
from assaylake.llm.html_extraction import extract_text, train_extractor
from assaylake.llm.language_id import identify_languages, train_language_model
from assaylake.llm.license_templates import BASE_NAMES
from assaylake.llm.licenses import distinct_labels, scan_licenses
from assaylake.llm.line_dedup import drop_repeated_lines
from assaylake.llm.mixing import Mix, cycle_weights
from assaylake.llm.quality import QualityModel, score_quality, train_quality_model
from assaylake.llm.sharding import save_shards, shuffle_into_shards
from assaylake.llm.simhash import find_near_duplicate_groups
from assaylake.scratch import new_folder
from assaylake.sources.datasets import table_path

MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
N_SHARDS = 8


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix with weights cycling 5, 2, 1, a 150% token budget and at most two epochs."""
    return Mix(docs, cycle_weights(5, 2, 1), share=1.5, max_epochs=2)


def train_standard_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model, holding out a fifth of the ids for evaluation."""
    return train_quality_model(docs, labels.filter(~_in_fold(0, of=5)))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership. A null id yields null, so it is neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % of == fold


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = load(spark, data_dir, "pages")
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", n_chars
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = load(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled token count in the standard mix, and its source's target."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source")
    return build_standard_mix(docs).usage()


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards and return each document's shard and slot.

    The sharding strategy (``law``) is 'rows': row counts differ by at most one. Changing the shard
    count moves every shard boundary, so ``grown_shard`` is null. A null text counts as zero bytes.
    """
    sharded = shuffle_into_shards(load(spark, data_dir, "documents"), N_SHARDS)
    content = coalesce("text", lit("")).cast("binary")
    return save_shards(sharded, new_folder(spark, "shards")).select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    docs = load(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_standard_quality_model(docs, load(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its remaining text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    deduped = drop_repeated_lines(docs, min_documents=3, min_length=20)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


KEPT_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents),
lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split)),
shared AS (
    SELECT key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT key, doc_id FROM lines WHERE length(key) >= 20)
    GROUP BY key HAVING count(*) >= 3),
judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS is_dropped
    FROM lines LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches = col("matches")
    closest = get(
        matches, array_position(matches.distance, array_min(matches.distance)) - 1
    )
    return match_benchmark(docs, benchmark).select(
        "doc_id",
        (array_size(matches) > 0).alias("contaminated"),
        array_size(matches).cast("long").alias("n_matches"),
        *(
            closest[name].alias(name)
            for name in ("item_id", "distance", "start", "end")
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and match positions for the four base licences."""
    titles = [template.title for template in BASE_NAMES]
    scanned = scan_licenses(load(spark, data_dir, "documents"))
    base_matches = F.filter("matches", lambda match: match.template.isin(titles))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        array_size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's same-label neighbours (cosine >= 0.98) and flag group representatives."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), 0.98, within="label"
    )


LINKED_VECTORS_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM embeddings),
usable AS MATERIALIZED (
    SELECT row_no, label, embedding::DOUBLE[] AS vector FROM numbered
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM usable a JOIN usable b USING (label)
    WHERE CASE WHEN a.row_no <> b.row_no AND len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
reached AS (
    SELECT row_no, vec_id AS reached_id FROM numbered
    UNION SELECT other, reached_id FROM reached JOIN links USING (row_no))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.row_no = numbered.row_no) AS n_links,
    component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered
JOIN (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
