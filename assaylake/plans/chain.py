"""End-to-end pipeline from the paginated service to Gold."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assaylake.plans.flatten import FlattenResult, flattening
from assaylake.plans.gold import GoldResult, publish_gold
from assaylake.plans.ingest import IngestResult, ingest
from assaylake.plans.silver import SilverResult, publish_parsed
from assaylake.sources.catalog import NamedTable
from assaylake.sources.landing import LandingZone
from assaylake.sources.service import PageService


@dataclass(frozen=True)
class PipelineResult:
    ingested: IngestResult
    flattened: FlattenResult
    silver: SilverResult
    gold: GoldResult

    @property
    def is_complete(self) -> bool:
        """Whether every feed was read in full and passed the quality gate."""
        failure_counts = (
            self.ingested.n_stopped,
            self.flattened.n_unreadable,
            self.silver.n_rejected,
        )
        return not any(failure_counts)


def run_pipeline(
    service: PageService,
    feeds: DataFrame,
    zone: LandingZone,
    root: str,
    table_prefix: str = "activity",
    source_keys: Mapping[str, str] | None = None,
    list_molecules: bool = True,
) -> PipelineResult:
    """Ingest ``feeds`` into ``zone``, then flatten, validate and aggregate them under ``root``.

    The quality gate treats each feed's available pages as one batch. Every stage saves its output,
    but the gate reuses the records parsed during flattening. Ingestion is append-only and later
    stages overwrite their output, so the pipeline is idempotent: rerunning it after an interruption
    produces the same Gold table without refetching any page.
    """
    spark = feeds.sparkSession
    labelled_table = NamedTable(spark, f"{table_prefix}_labelled", f"{root}/labelled")
    gold_table = NamedTable(spark, f"{table_prefix}_gold", f"{root}/gold")

    ingested = ingest(service, feeds, zone)
    with flattening(zone.files(), f"{root}/silver_json", source_keys) as (
        flattened,
        parsed,
    ):
        pages = parsed.withColumnRenamed("feed_id", "batch_id")
        silver = publish_parsed(pages, pages.select("batch_id"), f"{root}/silver")
    gold = publish_gold(
        silver.flat.drop("batch_id"), labelled_table, gold_table, list_molecules
    )
    return PipelineResult(ingested, flattened, silver, gold)
