"""Client for a hosted decision service, called from the executors.

The service accepts a POST with an application's JSON. It returns 200 with the decision, or 202 with
a decision id to poll. Every response is stored raw and parsed downstream.
"""

import hashlib
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_POLLS = 15

# Takes URL, headers, body (None for a GET) and a timeout in seconds. Returns status and body,
# both None if no response was received.
Transport = Callable[
    [str, dict[str, str], str | None, float], tuple[int | None, str | None]
]

_REPLY_SCHEMA = (
    "call_id bigint, email string, request_id string, poll_no int, "
    "received_at timestamp_ntz, http_status int, body string"
)
_REPLY_ARROW_SCHEMA = pa.schema(
    {
        "call_id": pa.int64(),
        "email": pa.string(),
        "request_id": pa.string(),
        "poll_no": pa.int32(),
        "received_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def http_transport(
    url: str, headers: dict[str, str], body: str | None, timeout: float
) -> tuple[int | None, str | None]:
    request = urllib.request.Request(url, None if body is None else body.encode())
    for name, value in headers.items():
        # The API key must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def _parse_decision_id(body: str | None) -> str | None:
    try:
        return urllib.parse.quote(json.loads(body)["metadata"]["decision_id"], safe="")
    except (KeyError, TypeError, ValueError):
        return None


@dataclass(frozen=True)
class DecisionService:
    """Service connection settings. Concurrent calls are capped at `tasks * calls_per_task`."""

    url: str
    api_key: str = field(repr=False)
    tasks: int = 8
    calls_per_task: int = 8
    request_timeout: float = 30
    poll_timeout: float = 15
    poll_interval: float = 2
    transport: Transport = http_transport

    def call(self, payload: str) -> Iterator[tuple[int | None, str | None]]:
        """Send one request and yield its response, followed by any polling responses.

        Spark may run a task twice. The idempotency key lets the service detect the duplicate.
        """
        headers = {
            "Accept": "application/json",
            "Content-Type": "application/json",
            "Idempotency-Key": hashlib.sha256(payload.encode()).hexdigest(),
            "X-Api-Key": self.api_key,
        }
        status, body = self.transport(self.url, headers, payload, self.request_timeout)
        yield status, body
        decision_id = (
            _parse_decision_id(body) if status == HTTPStatus.ACCEPTED else None
        )
        for _ in range(MAX_POLLS if decision_id else 0):
            time.sleep(self.poll_interval)
            status, body = self.transport(
                f"{self.url}/{decision_id}", headers, None, self.poll_timeout
            )
            yield status, body
            if status == HTTPStatus.OK:
                return


def call_service(requests: DataFrame, service: DecisionService) -> DataFrame:
    """Send the requests (`call_id`, `email`, `request_id`, `payload`) and return a row per response.

    Every action on the result repeats the calls, so write it once and read the stored output.
    """

    def fetch_responses(request: dict) -> list[dict]:
        return [
            request
            | {
                "poll_no": poll_no,
                "received_at": datetime.now(UTC).replace(tzinfo=None),
                "http_status": status,
                "body": body,
            }
            for poll_no, (status, body) in enumerate(service.call(request["payload"]))
        ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(service.calls_per_task) as pool:
            for batch in batches:
                responses = [
                    row
                    for rows in pool.map(fetch_responses, batch.to_pylist())
                    for row in rows
                ]
                yield pa.RecordBatch.from_pylist(responses, _REPLY_ARROW_SCHEMA)

    return requests.repartition(service.tasks, "call_id").mapInArrow(
        process_partition, _REPLY_SCHEMA
    )
