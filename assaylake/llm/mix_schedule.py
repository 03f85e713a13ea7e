"""Assign a source block to each slot of a data mix, using only the source sizes.

Shards are grouped into runs, and each run is sampled independently by one task. A run has a
proportional quota of blocks for each source. Its shards sample multinomial counts weighted by the
remaining quotas, so individual shards vary randomly while the overall mix meets its targets
exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaylake.llm.randomness import permute_indexes, splitmix64
from assaylake.llm.words import concat_ranges
from assaylake.operators.skew import MAX_TASKS

SHARDS_PER_RUN = 64

_SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Split ``budget`` by weight, redistributing any excess over ``max_epochs * size``."""
    active_sources = [i for i, weight in enumerate(weights) if weight > 0]
    saturation_order = sorted(active_sources, key=lambda i: sizes[i] / weights[i])
    remaining_weights = np.cumsum([weights[i] for i in reversed(saturation_order)])[
        ::-1
    ].tolist()
    targets = [0.0] * len(sizes)
    for i, remaining_weight in zip(saturation_order, remaining_weights):
        fair_share = max(budget, 0.0) * weights[i] / remaining_weight
        targets[i] = min(fair_share, float(max_epochs * sizes[i]))
        budget -= targets[i]
    return targets


@dataclass(frozen=True)
class Schedule:
    """Schedule that samples ``wanted[i]`` tokens from source ``i``, which has ``sizes[i]``."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_length: int
    blocks_per_shard: int
    seed: int

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``(shard, slot)``, with its block and the prefix ``length`` to use.

        Each ``epoch`` of a source reshuffles the full blocks and puts the partial block last. A
        source's final sampled block is truncated to meet its target.
        """
        n_runs = math.ceil(
            self._quotas().sum() / (SHARDS_PER_RUN * self.blocks_per_shard)
        )

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run_id in batch["id"].to_pylist():
                    yield from self._draw_run(run_id)

        runs = spark.range(0, n_runs, 1, min(max(n_runs, 1), MAX_TASKS))
        return runs.mapInArrow(generate_slots, _SLOT_SCHEMA)

    def _n_blocks(self, n_tokens: np.ndarray) -> np.ndarray:
        return (n_tokens + self.block_length - 1) // self.block_length

    def _quotas(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._n_blocks(self.sizes) + self._n_blocks(remainder)

    def _drawn_before(self, shard: int) -> np.ndarray:
        """Return per-source slot counts before a run's first shard, non-decreasing in ``shard``."""
        quotas = self._quotas().tolist()
        total, counts = sum(quotas), []
        n_slots = min(shard * self.blocks_per_shard, total)
        for quota in quotas:
            counts.append(n_slots * quota // total if quota else 0)
            n_slots = n_slots - counts[-1]
            total = total - quota
        return np.array(counts)

    def _draw_run(self, run_id: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(splitmix64(self.seed, run_id))
        shard = run_id * SHARDS_PER_RUN
        offsets = self._drawn_before(shard)
        end_offsets = self._drawn_before(shard + SHARDS_PER_RUN)
        while n_slots := min(self.blocks_per_shard, (end_offsets - offsets).sum()):
            counts = _sample_capped_multinomial(rng, n_slots, end_offsets - offsets)
            sources = np.repeat(np.arange(len(counts)), counts)
            slots = {"shard": np.full(n_slots, shard), "slot": rng.permutation(n_slots)}
            yield pa.record_batch(
                slots | self._blocks(sources, offsets[sources] + concat_ranges(counts))
            )
            offsets, shard = offsets + counts, shard + 1

    def _blocks(
        self, sources: np.ndarray, draw_indexes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each source and draw index to an epoch, block index and length."""
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(draw_indexes, self._n_blocks(sizes))
        tokens_in_epoch = np.minimum(sizes, self.wanted[sources] - epochs * sizes)
        lengths = np.minimum(
            self.block_length, tokens_in_epoch - positions * self.block_length
        )
        n_full = sizes // self.block_length
        keys = splitmix64(self.seed, sources, epochs)
        blocks = positions.copy()
        is_full = positions < n_full
        blocks[is_full] = permute_indexes(
            positions[is_full], n_full[is_full], keys[is_full]
        )
        return {
            "source_no": sources,
            "epoch": epochs,
            "block": blocks,
            "length": lengths,
        }


def _sample_capped_multinomial(
    rng: np.random.Generator, n: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample counts summing to ``n``, weighted by ``quotas``. Draws over quota are resampled."""
    counts = np.zeros_like(quotas)
    while n_remaining := n - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, capacity / capacity.sum()), capacity
        )
    return counts
