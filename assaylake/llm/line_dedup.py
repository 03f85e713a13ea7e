"""Remove boilerplate lines repeated across documents, such as menus, signatures and notices.

Detection shuffles only line hashes and positions. The full texts are shuffled once, to join them
with the positions to drop. Everything runs in the JVM.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    split,
    transform,
    translate,
    when,
)

from assaylake.llm.rows import digest, pack_with_key, unpack
from assaylake.llm.words import WHITE_SPACE
from assaylake.operators.joins import lookup_join, salted_join
from assaylake.operators.skew import HotKeys
from assaylake.scratch import Staged


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that occurs in ``min_documents`` or more documents is kept only in
    the document with the largest id. Retained lines are unchanged and keep their order.

    A null or empty text counts as one empty line and is returned as an empty string. Every row is
    returned, even if all its lines are dropped. Rows with the same id count as one document, and
    null is treated as the smallest id.
    """
    packed = pack_with_key(docs, doc_id=col("doc_id"))
    lines = split(coalesce(col("row.text"), lit("")), "\n")
    exploded = packed.select(
        "key", "doc_id", posexplode(lines).alias("position", "line")
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    long_lines = trimmed.filter(length("line") >= min_length)
    normalized = long_lines.withColumn("line", _lower_ascii(col("line")))
    hashed = Staged(normalized.withColumn("line", digest(col("line"))))

    to_drop = _find_dropped_positions(hashed, min_documents)
    hot_keys = HotKeys(docs.select("doc_id"), ["doc_id"])
    joined = salted_join(
        packed, to_drop, ["key", "doc_id"], "left", null_safe=True, hot=hot_keys
    )
    return _reassemble(joined.withColumn("lines", lines))


def _lower_ascii(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _find_dropped_positions(lines: Staged, min_documents: int) -> DataFrame:
    """Return ``(key, doc_id, lost)`` per affected row, with the positions to drop in ``lost``."""
    doc_lines = lines.rows.select("line", "doc_id").distinct()
    counts = doc_lines.groupBy("line").agg(
        count("*").alias("n"), F.max("doc_id").alias("keeper")
    )
    repeated_lines = Staged(counts.filter(col("n") >= min_documents).drop("n")).rows
    hot_keys = HotKeys(lines.rows, ["line"], lines.n_rows)
    matched = lookup_join(lines.rows, repeated_lines, ["line"], hot=hot_keys)
    to_drop = matched.filter(~col("doc_id").eqNullSafe(col("keeper")))
    return to_drop.groupBy("key", "doc_id").agg(collect_set("position").alias("lost"))


def _reassemble(docs: DataFrame) -> DataFrame:
    lines, to_drop = col("lines"), col("lost")
    kept_positions = array_except(sequence(lit(0), array_size(lines) - 1), to_drop)
    cleaned_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return unpack(
        docs,
        text=coalesce(
            when(to_drop.isNotNull(), cleaned_text), col("row.text"), lit("")
        ),
        n_lines=array_size(lines).cast("long"),
        n_dropped=coalesce(array_size(to_drop), lit(0)).cast("long"),
    )
