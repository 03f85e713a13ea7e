"""Live and recorded implementations of the paginated activity API, mapping requests to responses."""

from abc import ABC, abstractmethod
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from assaylake.functions.page_json import count_records, is_json
from assaylake.functions.paging import PAGE_SIZE, count_full_pages
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import first_row_per_group
from assaylake.schemas import RECORDED_CALL_SCHEMA
from assaylake.sources.datasets import empty_dataframe
from assaylake.sources.http_client import (
    CLIENT_ERRORS,
    SERVER_ERRORS,
    PageClient,
    RetryPolicy,
)

PAGE_KEY = ["feed_id", "page_offset"]

_LAST_CALL_SCHEMA = "calls int, network_error string, http_status int, body string"


class PageService(ABC):
    """An API with limit/offset pagination and one result set per feed."""

    policy: RetryPolicy

    # A feed's stop reason when a page gets no response in a wave (one round of requests).
    # None if the next wave may still fetch the page.
    cause_if_unanswered: str | None

    @abstractmethod
    def pages_ahead(
        self, cursors_df: DataFrame, page_size: int, wave_no: int
    ) -> DataFrame:
        """Return the ``(feed_id, page, page_offset)`` to request next, starting at each cursor."""

    @abstractmethod
    def last_calls(
        self, requests_df: DataFrame, page_size: int, stop_early: bool
    ) -> DataFrame:
        """Add the attempt count and the final attempt's error, status and body to each request."""

    def fetch(
        self,
        requests_df: DataFrame,
        page_size: int = PAGE_SIZE,
        stop_early: bool = False,
    ) -> DataFrame:
        """Fetch each ``(feed_id, page_offset)`` independently, applying the retry policy.

        Adds ``outcome``, ``calls``, ``wait_seconds``, ``http_status``, ``body`` and, for a valid
        page, ``n_records``. The outcome is 'ok', 'invalid_json', 'client_error' (not retryable),
        'request_error' (could not be sent, e.g. an invalid URL) or 'exhausted' (no retries left).
        With ``stop_early``, requests after a feed's failed or partial page may be dropped.
        """
        network_error = col("network_error")
        status = col("http_status")
        body = col("body")
        failure_reason = (
            when(is_transient() & (col("calls") == self.policy.max_calls), "exhausted")
            .when(network_error.isNotNull(), "request_error")
            .when(status.between(*CLIENT_ERRORS), "client_error")
        )
        responses_df = self.last_calls(requests_df, page_size, stop_early).withColumn(
            "n_records", when(failure_reason.isNull(), count_records(body))
        )
        is_valid_json = col("n_records").isNotNull() | is_json(body)
        return responses_df.select(
            *requests_df.columns,
            coalesce(
                failure_reason, when(is_valid_json, "ok"), lit("invalid_json")
            ).alias("outcome"),
            "calls",
            total_backoff_seconds(self.policy, col("calls")).alias("wait_seconds"),
            when(network_error.isNull(), status).alias("http_status"),
            "body",
            "n_records",
        )


def is_transient() -> Column:
    """Return whether a call failed with a network or server error. Never null."""
    is_server_error = coalesce(col("http_status").between(*SERVER_ERRORS), lit(False))
    return col("network_error").isNotNull() | is_server_error


def total_backoff_seconds(policy: RetryPolicy, n_calls: Column) -> Column:
    """Return the cumulative backoff under ``policy`` for ``n_calls`` attempts at one page."""
    return element_at(lit([0, *accumulate(policy.waits)]), n_calls)


class LiveService(PageService):
    """Calls the service from the executors, using at most ``max_connections`` connections.

    A feed's page count is not known in advance, so each wave doubles the pages requested per feed,
    up to ``max_wave_pages``. Each connection fetches its pages of a feed in offset order, so with
    ``stop_early``, an outage or the end of a feed wastes at most one page request per connection,
    regardless of wave size.

    Every Spark action on the responses calls the service again: write them once and read them back.
    """

    cause_if_unanswered = None

    def __init__(
        self, client: PageClient, max_connections: int = 8, max_wave_pages: int = 4096
    ):
        self.policy = client.policy
        self._client = client
        self._max_connections = max_connections
        self._max_wave_pages = max_wave_pages

    def pages_ahead(
        self, cursors_df: DataFrame, page_size: int, wave_no: int
    ) -> DataFrame:
        n_pages = min(2**wave_no, self._max_wave_pages)
        exploded_df = cursors_df.withColumn(
            "step", explode(sequence(lit(0), lit(n_pages - 1)))
        )
        step = col("step").cast("bigint")
        return exploded_df.select(
            "feed_id",
            (col("page") + step).alias("page"),
            (col("page_offset") + step * page_size).alias("page_offset"),
        )

    def last_calls(
        self, requests_df: DataFrame, page_size: int, stop_early: bool
    ) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_LAST_CALL_SCHEMA)]
        )
        repartitioned_df = requests_df.repartition(self._max_connections, *PAGE_KEY)
        fetch_batches = partial(
            self._client.answer_batches, page_size=page_size, stop_early=stop_early
        )
        return repartitioned_df.sortWithinPartitions(*PAGE_KEY).mapInArrow(
            fetch_batches, schema
        )


class RecordedService(PageService):
    """Replays responses by joining against a table of recorded calls, without backoff delays.

    The n-th call for a page uses the row whose ``attempt`` is n. A missing row is a network error.
    """

    cause_if_unanswered = "exhausted"

    def __init__(self, calls: DataFrame, policy: RetryPolicy = RetryPolicy()):
        self.policy = policy
        self._calls = calls

    def feeds(self) -> DataFrame:
        return self._calls.select("feed_id")

    def addresses(self) -> DataFrame:
        """Return the distinct recorded ``(feed_id, page_offset)`` keys, regardless of outcome."""
        return self._calls.select(*PAGE_KEY).distinct()

    def pages_ahead(
        self, cursors_df: DataFrame, page_size: int, wave_no: int
    ) -> DataFrame:
        start_offsets_df = cursors_df.select(
            "feed_id", "page", col("page_offset").alias("start")
        )
        recorded_df = lookup_join(
            self._calls.select(*PAGE_KEY), start_offsets_df, ["feed_id"]
        )
        step = count_full_pages(col("page_offset") - col("start"), page_size)
        pages_df = recorded_df.select(
            "feed_id", (col("page") + step).alias("page"), "page_offset"
        )
        return pages_df.filter(col("page").isNotNull()).distinct()

    def last_calls(
        self, requests_df: DataFrame, page_size: int, stop_early: bool
    ) -> DataFrame:
        attempt = col("attempt")
        max_attempts = self.policy.max_calls
        is_terminal = ~is_transient() | (attempt == max_attempts)
        terminal_calls_df = self._calls.filter(
            attempt.between(1, max_attempts) & is_terminal
        )
        # Force a sort-merge join: bodies compress so well that Spark, estimating from file size,
        # would broadcast gigabytes of data.
        last_calls_df = first_row_per_group(
            terminal_calls_df, PAGE_KEY, ["attempt"]
        ).hint("merge")
        responses_df = requests_df.join(last_calls_df, PAGE_KEY, "left")
        network_error = when(attempt.isNull(), "connection").otherwise(
            col("network_error")
        )
        return responses_df.select(
            *requests_df.columns,
            coalesce(attempt, lit(max_attempts)).alias("calls"),
            network_error.alias("network_error"),
            "http_status",
            "body",
        )


class NullService(RecordedService):
    """No-op service used when no URL is configured. Feeds advance only through stored pages."""

    cause_if_unanswered = "no_service"

    def __init__(self, spark: SparkSession):
        super().__init__(empty_dataframe(spark, RECORDED_CALL_SCHEMA))
