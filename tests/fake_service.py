"""Fake HTTP sessions for testing the live client without network access."""

import sys
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy URL; the .invalid top-level domain is reserved and never resolves.
URL = "https://activities.invalid/{feed_id}"


def make_response(status=200, body="{}"):
    content = body if isinstance(body, bytes) else body.encode()
    return SimpleNamespace(status_code=status, content=content)


class ScriptedSession:
    """Fake session that returns the next response, or raises the next exception, on each call."""

    def __init__(self, *responses):
        self._script = list(responses)
        self.calls = []

    def get(self, url, params, timeout):
        self.calls.append((url, params, timeout))
        response = self._script.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


@dataclass(frozen=True)
class PaginatedSession:
    """Fake session that serves ``bodies[feed_id, offset]`` or HTTP 503 and logs calls to a file."""

    bodies: dict
    call_log: Path

    def __enter__(self):
        return self

    def __exit__(self, *_):
        pass

    def get(self, url, params, timeout):
        page_key = int(url.rpartition("/")[2]), params["offset"]
        with self.call_log.open("a") as log_file:
            log_file.write("{} {}\n".format(*page_key))
        return (
            make_response(200, self.bodies[page_key])
            if page_key in self.bodies
            else make_response(503)
        )

    def calls(self):
        lines = self.call_log.read_text().splitlines() if self.call_log.exists() else []
        return [tuple(map(int, line.split())) for line in lines]
