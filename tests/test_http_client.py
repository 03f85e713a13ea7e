"""Tests for the HTTP client's retry policy."""

import pytest
import requests

from assaylake.sources.http_client import PageClient, PageResponse, RetryPolicy
from tests.fake_service import URL, ScriptedSession, make_response

OK = PageResponse(None, 200, "{}")
NO_CONNECTION = requests.ConnectionError()
TOO_SLOW = requests.Timeout()


def get_page(*script, policy=RetryPolicy()):
    session, waits = ScriptedSession(*script), []
    n_calls, response = PageClient(URL, policy, sleep=waits.append).get_page(
        session, 7, 40, 20
    )
    assert n_calls == len(session.calls)
    return response, waits, session.calls


def test_request_includes_feed_id_pagination_params_and_timeout():
    _, _, calls = get_page(make_response())
    assert calls == [("https://activities.invalid/7", {"limit": 20, "offset": 40}, 30)]


@pytest.mark.parametrize(
    ("script", "last_reply", "waits"),
    [
        ([make_response()], OK, []),
        ([NO_CONNECTION, NO_CONNECTION, make_response()], OK, [2, 4]),
        ([TOO_SLOW, TOO_SLOW, make_response()], OK, [2, 4]),
        ([make_response(500), make_response()], OK, [2]),
        ([make_response(599), TOO_SLOW, make_response()], OK, [2, 4]),
        ([TOO_SLOW] * 3 + [make_response()], PageResponse("timeout"), [2, 4]),
        (
            [make_response(503)] * 3 + [make_response()],
            PageResponse(None, 503, "{}"),
            [2, 4],
        ),
        ([make_response(400), make_response()], PageResponse(None, 400, "{}"), []),
        ([make_response(429), make_response()], PageResponse(None, 429, "{}"), []),
        (
            [make_response(body="<html>"), make_response()],
            PageResponse(None, 200, "<html>"),
            [],
        ),
        (
            [make_response(body=b"\xff"), make_response()],
            PageResponse(None, 200, None),
            [],
        ),
        ([requests.TooManyRedirects(), make_response()], PageResponse("request"), []),
    ],
)
def test_only_transient_failures_are_retried(script, last_reply, waits):
    response, actual_waits, calls = get_page(*script)
    assert (response, actual_waits, len(calls)) == (last_reply, waits, len(waits) + 1)


def test_custom_policy_uses_exponential_backoff():
    _, waits, calls = get_page(
        *[TOO_SLOW] * 4, policy=RetryPolicy(4, 1, timeout_seconds=5)
    )
    assert waits == [1, 2, 4]
    assert {timeout for _, _, timeout in calls} == {5}


def test_policy_rejects_zero_max_calls():
    with pytest.raises(ValueError):
        RetryPolicy(max_calls=0)
