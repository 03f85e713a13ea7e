"""Mix sources according to target weights, in fixed-length token blocks.

Each source's documents are concatenated in a seeded order and split into blocks. A schedule
assigns blocks to shard slots and is joined to the blocks on their index. Packing and scheduling
use only token counts; texts are shuffled only when blocks or documents are read. A token is a word
delimited by ASCII whitespace.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    broadcast,
    bround,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from assaylake.llm.mix_schedule import Schedule, allocate_budget
from assaylake.llm.rows import (
    deduplicate_with_counts,
    pack_with_key,
    replicate_rows,
    unpack,
)
from assaylake.llm.words import WHITE_SPACE, Texts, make_text_udf
from assaylake.operators.joins import equi_join, salted_join
from assaylake.operators.skew import get_hot_key_threshold
from assaylake.scratch import Staged

# Every source has a weight, and each shard-sampling task holds all of them in memory.
MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_MIN_SLICE_BITS = 10
_BLOCK_KEYS = ["source_no", "block"]
_ROW_COLUMNS = ["key", "copy", "source_no", "size"]


def cycle_weights(*pattern: float) -> Weights:
    """Return weights that cycle ``pattern`` over the sources, sorted by code point, null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


class Mix:
    """A mix of ``docs`` weighted by ``source``, with a budget of ``share`` times their tokens.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sorted
    sources. Omitted sources are excluded. Each source is capped at ``max_epochs`` times its token
    count, and any excess is redistributed to the others. Each contributes its target, rounded to a
    whole token. The same rows and settings produce the same mix on any cluster.

    Null is treated as a separate source. A null or empty text has no tokens and is never sampled.
    A long text spans multiple blocks. Duplicate rows and rows with a null id are treated like any
    other row.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: float = 1.0,
        block_length: int = 1024,
        blocks_per_shard: int = 4096,
        seed: int = 0,
    ):
        if min(block_length, blocks_per_shard) < 1 or min(share, max_epochs) < 0:
            raise ValueError(
                "lengths must be positive, and share and max_epochs not negative"
            )
        self._docs = docs
        self._block_length = block_length
        self._max_epochs = max_epochs
        self._seed = seed
        size = make_text_udf(_count_words, "long")(col("text"))
        source = col("source").cast("string")
        doc_sizes = pack_with_key(docs, doc_id=col("doc_id"), source=source, size=size)
        row_counts = doc_sizes.groupBy("key", "doc_id", "source", "size").count()
        self._census = Staged(row_counts, total=F.sum("count"), most=F.max("count"))

        names, sizes = self._source_sizes()
        weight_by_source = weights(names) if callable(weights) else weights
        if not all(0 <= weight < math.inf for weight in weight_by_source.values()):
            raise ValueError("weights must be finite and not negative")
        source_weights = [weight_by_source.get(name, 0) for name in names]
        targets = np.array(
            allocate_budget(sizes, source_weights, share * sizes.sum(), max_epochs)
        )
        sources = {
            "source": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
        }
        self.sources = docs.sparkSession.createDataFrame(
            pa.table(sources | {"source_size": sizes, "target": targets})
        )
        target_tokens = np.round(targets).astype(np.int64)
        schedule = Schedule(sizes, target_tokens, block_length, blocks_per_shard, seed)
        self.slots = schedule.slots(docs.sparkSession)
        self._packed = self._pack()

    def spans(self) -> DataFrame:
        """Return the span (``first_word``, ``n_words``) of each document per ``(shard, slot)``."""
        spans = self._with_source(self._spans().filter(col("n_words") > 0))
        return spans.select(
            "shard", "slot", "source", "epoch", "doc_id", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, tokens ``taken``, and its source's size and target."""
        by_row = self._spans().groupBy("key", "copy", "doc_id", "source_no", "size")
        usage = self._with_source(by_row.agg(F.sum("n_words").alias("taken")))
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return ``tokens`` per ``(shard, slot)``. Only an epoch's last block can be partial."""
        texts = deduplicate_with_counts(self._docs).select("key", "row.text")
        packed_docs = salted_join(self._packed.filter(col("size") > 0), texts, ["key"])
        words = regexp_extract_all("text", lit(f"[^{WHITE_SPACE}]+"), 0)

        def extract_segment(block: Column) -> Column:
            first_word, n_words = self._overlap(block, lit(self._block_length))
            tokens = F.slice("words", (first_word + 1).cast("int"), n_words.cast("int"))
            return struct(block.alias("block"), tokens.alias("tokens"))

        segment_cols = inline(transform(self._block_numbers(), extract_segment))
        segments = packed_docs.withColumn("words", words).select(
            "source_no", "start", segment_cols
        )
        sorted_segments = array_sort(collect_list(struct("start", "tokens")))["tokens"]
        blocks = segments.groupBy(*_BLOCK_KEYS).agg(
            flatten(sorted_segments).alias("tokens")
        )
        slot_blocks = self._with_source(
            equi_join(self.slots, blocks.hint("merge"), _BLOCK_KEYS)
        )
        tokens = F.slice("tokens", 1, col("length").cast("int")).alias("tokens")
        return slot_blocks.select("shard", "slot", "source", "epoch", "block", tokens)

    def documents(self) -> DataFrame:
        """Return the mix as whole rows of ``docs``, within half a document of each source's target.

        A full epoch includes every row. A partial epoch starts with the rows whose middle word is
        in a sampled block, then adds or removes rows to get as close as possible to the target.
        This adjustment prefers rows no longer than a block, in a seeded order, so the error rarely
        reaches half a block.
        """
        target = bround("target").cast("long")
        source_size = col("source_size")
        mid_offset = _div(col("size"), 2) - col("first_word")
        n_draws = count_if((mid_offset >= 0) & (mid_offset < col("n_words"))).alias(
            "n_draws"
        )
        by_row = self._spans().filter(col("size") > 0).groupBy(*_ROW_COLUMNS)
        epochs = _div(target, source_size).alias("epochs"), (
            target % source_size
        ).alias("rest")
        df = Staged(
            self._with_source(by_row.agg(n_draws)).select(
                *_ROW_COLUMNS, "n_draws", *epochs
            )
        ).rows

        # Order sampled rows from long to short, then the others from short to long, so that the
        # partial epoch's cutoff falls among short rows.
        size_bucket = greatest(ceil(log2(col("size") / self._block_length)), lit(0))
        tier = when(col("n_draws") > col("epochs"), -size_bucket - 1).otherwise(
            size_bucket
        )
        in_partial_epoch = 2 * col("start") + col("size") < 2 * col("rest")
        n_taken = F.sum(col("epochs") + in_partial_epoch.cast("long")).alias("n_taken")
        counts = self._end_to_end(df, tier).groupBy("key").agg(n_taken)
        sampled = equi_join(
            deduplicate_with_counts(self._docs), counts.hint("merge"), ["key"]
        )
        max_copies = (self._census.stats["most"] or 0) * np.ceil(self._max_epochs)
        return unpack(replicate_rows(sampled, "n_taken", max_copies))

    def _source_sizes(self) -> tuple[list[Source], np.ndarray]:
        totals = self._census.rows.groupBy("source").agg(
            F.sum(col("size") * col("count"))
        )
        rows = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
        if len(rows) > MAX_SOURCES:
            raise ValueError(
                f"a mix takes at most {MAX_SOURCES} sources; group them first"
            )
        return [name for name, _ in rows], np.array(
            [size for _, size in rows], np.int64
        )

    def _pack(self) -> DataFrame:
        """Compute each row's ``start`` token offset within its source."""
        source_ids = broadcast(self.sources.select("source", "source_no"))
        row_counts = equi_join(
            self._census.rows, source_ids, ["source"], null_safe=True
        )
        replicated = replicate_rows(
            row_counts, "count", self._census.stats["most"] or 0
        )
        return self._end_to_end(replicated.drop("source", "count"), tier=lit(0))

    def _end_to_end(self, df: DataFrame, tier: Column) -> DataFrame:
        """Add ``start``, each row's token offset in its source, ordered by ``tier`` and then hash.

        Each tier is split into slices by the leading bits of the hash. Prefix sums are computed
        within each slice and across slice totals, so no task processes an entire source.
        """
        n_slices = (self._census.stats["total"] or 0) // get_hot_key_threshold(
            df.sparkSession
        )
        bits = max(_MIN_SLICE_BITS, n_slices.bit_length())
        rank = xxhash64(lit(self._seed), "key", "copy")
        slice_no = shiftleft(tier.cast("long"), bits) + shiftright(rank, 64 - bits)
        df = df.withColumns({"rank": rank, "slice": slice_no})

        def sum_preceding_tokens(keys: Sequence[str], *order_cols: str) -> Column:
            window = Window.partitionBy(*keys).orderBy(*order_cols)
            running_total = F.sum("size").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            return running_total - col("size")

        keys = ["source_no", "slice"]
        totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
        offsets = totals.select(
            *keys, sum_preceding_tokens(["source_no"], "slice").alias("start")
        )
        start = col("start") + sum_preceding_tokens(keys, "rank", "key", "copy")
        with_offsets = equi_join(df, offsets.hint("merge"), keys).withColumn(
            "start", start
        )
        return with_offsets.drop("rank", "slice")

    def _spans(self) -> DataFrame:
        """Left-join each row's blocks to their slots. Unsampled blocks get ``n_words`` of 0."""
        doc_blocks = self._packed.withColumn("block", explode(self._block_numbers()))
        joined = equi_join(doc_blocks, self.slots.hint("merge"), _BLOCK_KEYS, "left")
        length = col("length")
        overlap = self._overlap(col("block"), length)
        first_word, n_words = (when(length.isNotNull(), value) for value in overlap)
        return joined.withColumns(
            {"first_word": first_word, "n_words": n_words.otherwise(0)}
        )

    def _block_numbers(self) -> Column:
        start, size = col("start"), col("size")
        blocks = sequence(
            *(_div(pos, self._block_length) for pos in (start, start + size - 1))
        )
        # Many empty rows can start in one block, so give each its own negative id to avoid skew.
        sentinel_block = xxhash64("key", "copy").bitwiseOR(-(2**63))
        return when(size > 0, blocks).otherwise(array(sentinel_block))

    def _overlap(self, block: Column, length: Column) -> tuple[Column, Column]:
        """Return the offset and count of a row's words in a block's first ``length`` tokens."""
        block_start = block * self._block_length - col("start")
        offset = greatest(block_start, lit(0))
        return offset, greatest(
            least(block_start + length, col("size")) - offset, lit(0)
        )

    def _with_source(self, df: DataFrame) -> DataFrame:
        return equi_join(df, broadcast(self.sources), ["source_no"])


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _count_words(chunk: pa.Array) -> pa.Array:
    texts = Texts.of(chunk)
    is_space = texts.is_any_of(WHITE_SPACE)
    return pa.array(texts.count(is_space[1:] & ~is_space[:-1]))
