"""SimHash near-duplicate detection with a meet-in-the-middle pair search.

Two fingerprints within Hamming distance ``d`` share a variant within ``ceil(d / 2)`` of both. Each
distinct fingerprint is therefore expanded to its Hamming ball of that radius, and the variants are
used as join keys. The number of fingerprints per variant is bounded by the ball size (65 for a
distance of 2), so there are no hot keys however often a text is duplicated.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, col, explode, lit, struct

from assaylake.llm.groups import with_component_min
from assaylake.llm.rows import deduplicate_with_counts, pack_with_key, unpack
from assaylake.operators.joins import equi_join, lookup_join
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged

SHINGLE_SEED = 42
# Above this distance, a Hamming ball has tens of thousands of variants.
MAX_DISTANCE = 4

_WINDOW_BYTES = 2**18
_WHITE_SPACE = re.compile(rb"\s")


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates. A text with too few words forms a
    single shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [_fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(values, pa.int64())

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts without words get no special treatment. The minimum
    skips nulls, so it is null only if every id in the component is. Other columns are ignored.
    """
    hashed = Staged(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("node"))
    )
    groups = Staged(
        _group_fingerprints(hashed.rows, "doc_id", max_distance).select("node", "least")
    )
    hot_keys = HotKeys(hashed.rows, ["node"], hashed.n_rows)
    labelled = lookup_join(
        hashed.rows, groups.rows, ["node"], hot=hot_keys, lookup_rows=groups.n_rows
    )
    return labelled.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    doc_id = col("row.doc_id")
    rank = struct(doc_id.isNull().alias("lacks_id"), doc_id, "key").alias("rank")
    fingerprint = simhash(col("row.text"), shingle_words).alias("node")
    groups = _group_fingerprints(
        pack_with_key(docs).select(rank, fingerprint), "rank", max_distance
    )
    canonical_keys = groups.filter(col("rank.key") == col("least.key")).select(
        "rank.key"
    )
    return unpack(
        equi_join(
            deduplicate_with_counts(docs),
            canonical_keys.hint("merge"),
            ["key"],
            "left_semi",
        )
    )


def find_close_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return unique ``(node, neighbour)`` pairs of distinct nodes within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = explode(lit(_build_hamming_masks(math.ceil(max_distance / 2)))).alias(
        "flipped"
    )
    # The mask compresses far better than the fingerprint, which can be recovered by XOR.
    variants = fingerprints.select("node", masks).select(
        col("node").bitwiseXOR(col("flipped")).alias("variant"), "flipped"
    )
    node, neighbour = (
        col(f"{side}.variant").bitwiseXOR(col(f"{side}.flipped"))
        for side in ("one", "other")
    )
    same_variant = col("one.variant") == col("other.variant")
    is_close = (node < neighbour) & (
        bit_count(node.bitwiseXOR(neighbour)) <= max_distance
    )
    pairs = variants.alias("one").join(
        variants.alias("other").hint("merge"), same_variant & is_close
    )
    return pairs.select(node.alias("node"), neighbour.alias("neighbour")).distinct()


def _group_fingerprints(
    fingerprints: DataFrame, value_col: str, max_distance: int
) -> DataFrame:
    """Return each fingerprint's minimum ``value_col`` and its component's minimum as ``least``."""
    nodes = Staged(
        fingerprints.groupBy("node").agg(F.min(value_col).alias(value_col))
    ).rows
    return with_component_min(nodes, find_close_pairs(nodes, max_distance), value_col)


def _build_hamming_masks(radius: int) -> np.ndarray:
    bit_sets = (
        bits for n_bits in range(radius + 1) for bits in combinations(range(64), n_bits)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles one window at a time to limit memory use on long texts."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _WINDOW_BYTES)
        end = separator.end() if separator else len(text)
        words = words + text[start:end].lower().split()
        if len(words) >= shingle_words:
            has_full_shingle = True
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words = words[len(words) - shingle_words + 1 :]
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
