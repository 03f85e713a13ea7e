"""HTTP client that executors use to call the live service.

This module imports nothing from the package and is pickled by value with each task, so the
library does not need to be installed on executors.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

try:
    import requests
except ImportError:
    requests = None

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inclusive HTTP status ranges. Client errors are permanent; server errors are retryable.
CLIENT_ERRORS = (400, 499)
SERVER_ERRORS = (500, 599)

_RESPONSE_TYPES = (pa.int32(), pa.string(), pa.int32(), pa.string())
_PAGES_PER_BATCH = 64


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy. Defaults to three attempts, a 30s timeout and 2s/4s delays."""

    max_calls: int = 3
    first_wait_seconds: int = 2
    timeout_seconds: float = 30

    def __post_init__(self) -> None:
        if self.max_calls < 1:
            raise ValueError("max_calls must be at least 1")

    @property
    def waits(self) -> list[int]:
        """The backoff delay before each retry, in seconds."""
        return [self.first_wait_seconds << retry for retry in range(self.max_calls - 1)]


class PageResponse(NamedTuple):
    network_error: str | None = None
    http_status: int | None = None
    body: str | None = None

    @property
    def is_transient(self) -> bool:
        if self.network_error:
            return self.network_error in ("connection", "timeout")
        return SERVER_ERRORS[0] <= self.http_status <= SERVER_ERRORS[1]

    def is_full_page(self, page_size: int) -> bool:
        """Return whether this is a successful, full page, meaning more pages may follow."""
        try:
            records = json.loads(self.body)["activities"]
            return self.http_status < CLIENT_ERRORS[0] and len(records) >= page_size
        except (KeyError, RecursionError, TypeError, ValueError):
            return False


@dataclass(frozen=True)
class PageClient:
    """Fetches pages from ``url``, a template with a ``{feed_id}`` placeholder.

    Pass ``open_session`` to configure headers, proxies or credentials for each task's session.
    """

    url: str
    policy: RetryPolicy = RetryPolicy()
    open_session: Callable[[], requests.Session] | None = None
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if requests is None:
            raise ImportError("calling a live service needs the package 'requests'")

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch], page_size: int, stop_early: bool
    ) -> Iterator[pa.RecordBatch]:
        """Send each request over one connection, appending its attempt count and final response.

        With ``stop_early``, requests after a feed's first failed or partial page are dropped.
        """
        stopped_feeds = set() if stop_early else None
        with (self.open_session or requests.Session)() as session:
            for batch in batches:
                for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                    chunk = batch.slice(start, _PAGES_PER_BATCH)
                    yield self._answer(session, chunk, page_size, stopped_feeds)

    def get_page(
        self, session: requests.Session, feed_id: int, offset: int, page_size: int
    ) -> tuple[int, PageResponse]:
        """Fetch a page with retries and return the attempt count and final response.

        Failures are reported in the response rather than raised.
        """
        url = self.url.replace("{feed_id}", str(feed_id))
        params = {"limit": page_size, "offset": offset}
        responses = [self._call(session, url, params)]
        for delay_seconds in self.policy.waits:
            if responses[-1].is_transient:
                self.sleep(delay_seconds)
                responses.append(self._call(session, url, params))
        return len(responses), responses[-1]

    def _answer(
        self,
        session: requests.Session,
        batch: pa.RecordBatch,
        page_size: int,
        stopped_feeds: set | None,
    ) -> pa.RecordBatch:
        sent_indices, results = [], []
        for row_index, request in enumerate(batch.to_pylist()):
            if (feed_id := request["feed_id"]) not in (stopped_feeds or ()):
                n_calls, response = self.get_page(
                    session, feed_id, request["page_offset"], page_size
                )
                sent_indices.append(row_index)
                results.append((n_calls, *response))
                if stopped_feeds is not None and not response.is_full_page(page_size):
                    stopped_feeds.add(feed_id)
        batch = batch.take(pa.array(sent_indices, pa.int32()))
        for col_index, (name, dtype) in enumerate(
            zip(("calls", *PageResponse._fields), _RESPONSE_TYPES)
        ):
            batch = batch.append_column(
                name, pa.array([row[col_index] for row in results], dtype)
            )
        return batch

    def _call(
        self, session: requests.Session, url: str, params: dict[str, int]
    ) -> PageResponse:
        try:
            response = session.get(
                url, params=params, timeout=self.policy.timeout_seconds
            )
        except requests.Timeout:
            return PageResponse("timeout")
        except requests.ConnectionError:
            return PageResponse("connection")
        except requests.RequestException:
            return PageResponse("request")
        try:
            return PageResponse(
                None, response.status_code, response.content.decode("utf-8-sig")
            )
        except UnicodeDecodeError:
            return PageResponse(None, response.status_code)
