"""Service health metrics computed from recorded API calls."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from assaylake.functions.page_json import count_records
from assaylake.functions.times import utc_date
from assaylake.operators.quantiles import exact_quantiles, nearest_rank
from assaylake.sources.http_client import CLIENT_ERRORS, SERVER_ERRORS, RetryPolicy
from assaylake.sources.service import PAGE_KEY, is_transient, total_backoff_seconds


def compute_daily_health(calls: DataFrame) -> DataFrame:
    """Compute call counts, error counts by type and exact p95 latency per UTC day."""
    dated_calls = calls.withColumn("call_date", utc_date(col("recorded_at")))
    has_response = col("network_error").isNull()
    status = col("http_status")
    daily_counts = dated_calls.groupBy("call_date").agg(
        count("*").alias("n_calls"),
        count_if(~has_response).alias("n_network_errors"),
        count_if(has_response & status.between(*SERVER_ERRORS)).alias(
            "n_server_errors"
        ),
        count_if(has_response & status.between(*CLIENT_ERRORS)).alias(
            "n_client_errors"
        ),
    )
    p95 = {"p95_elapsed_ms": nearest_rank(Fraction(95, 100))}
    latency = exact_quantiles(dated_calls, ["call_date"], "elapsed_ms", p95)
    return daily_counts.join(latency.drop("n_rows"), "call_date", "left")


def simulate_retry_budgets(calls: DataFrame, most_calls: int = 5) -> DataFrame:
    """Simulate the outcomes of recorded pages for each attempt limit from 1 to ``most_calls``.

    A page's first non-transient response determines its outcome under every limit, so pages are
    aggregated by that response once. Malformed responses, such as HTML or truncated JSON, are not
    retried and yield no page; they are counted in ``n_unusable``.
    """
    is_terminal = (col("attempt") >= 1) & ~is_transient()
    is_client_error = is_terminal & col("http_status").between(*CLIENT_ERRORS)
    is_valid_page = is_terminal & count_records(col("body")).isNotNull()
    pages = calls.groupBy(*PAGE_KEY).agg(
        F.min(when(is_terminal, col("attempt"))).alias("ends_at"),
        F.min(when(is_client_error, col("attempt"))).alias("refused_at"),
        F.min(when(is_valid_page, col("attempt"))).alias("page_at"),
    )
    attempt_limits = explode(sequence(lit(1), lit(most_calls)))
    outcome_counts = pages.groupBy("ends_at", "refused_at", "page_at").count()

    is_complete = coalesce(col("ends_at") <= col("max_calls"), lit(False))
    is_rejected = col("refused_at").eqNullSafe(col("ends_at"))
    is_usable = col("page_at").eqNullSafe(col("ends_at"))
    n_calls = least("ends_at", "max_calls")
    page_metrics = {
        "n_pages": (is_complete & ~is_rejected & is_usable).cast("int"),
        "n_unusable": (is_complete & ~is_rejected & ~is_usable).cast("int"),
        "n_refused": (is_complete & is_rejected).cast("int"),
        "n_exhausted": (~is_complete).cast("int"),
        "n_calls": n_calls,
        "wait_seconds": total_backoff_seconds(RetryPolicy(most_calls), n_calls),
    }
    totals = [
        F.sum(col("count") * metric).alias(name)
        for name, metric in page_metrics.items()
    ]
    return (
        outcome_counts.withColumn("max_calls", attempt_limits)
        .groupBy("max_calls")
        .agg(*totals)
    )
