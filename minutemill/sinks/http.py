"""HTTP client for the remote sinks. This module runs inside tasks and does not use Spark."""

import gzip
import json
import time
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError


@dataclass(frozen=True)
class Request:
    """An HTTP POST request. Its ``name`` is unique and stable across retries."""

    name: str
    url: str
    headers: Mapping[str, str]
    body: bytes


@dataclass(frozen=True)
class Response:
    """An HTTP response, with the request body as text if the transport recorded it."""

    status: int
    body: bytes = b""
    recording: str = ""


Transport = Callable[[Request], Response]


class DeliveryError(RuntimeError):
    """Raised when a request fails on every attempt."""


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests over the network."""

    timeout_seconds: float = 60

    def __call__(self, request: Request) -> Response:
        http_request = urllib.request.Request(
            request.url, request.body, dict(request.headers)
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(response.status, response.read())
        except HTTPError as error:
            return Response(error.code, error.read())


def record_only(request: Request) -> Response:
    """Dry-run transport that accepts every request and records its decompressed body."""
    body = (
        gzip.decompress(request.body)
        if _is_compressed(request.headers)
        else request.body
    )
    return Response(200, recording=body.decode())


def _is_compressed(headers: Mapping[str, str]) -> bool:
    return headers.get("Content-Encoding") == "gzip"


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff settings: maximum attempts and an initial delay doubled on each retry."""

    attempts: int = 5
    pause_seconds: float = 0.5


@dataclass(frozen=True)
class Endpoint:
    """The URL, headers, batch size and payload format used to post entries."""

    url: str
    headers: Mapping[str, str]
    batch_size: int
    is_bulk_api: bool = False

    def request(self, name: str, entries: Sequence[str]) -> Request:
        """Build a request whose body contains the newline-terminated ``entries``."""
        body = "".join(f"{entry}\n" for entry in entries).encode()
        if _is_compressed(self.headers):
            body = gzip.compress(body, compresslevel=6)
        return Request(name, self.url, self.headers, body)

    def entries(self, text: str) -> list[str]:
        """Split a request body into entries. Each bulk API entry spans two lines."""
        lines = text.split("\n")[:-1]
        lines_per_entry = 2 if self.is_bulk_api else 1
        return [
            "\n".join(lines[i : i + lines_per_entry])
            for i in range(0, len(lines), lines_per_entry)
        ]

    def accepts(self, response: Response) -> bool:
        """Return whether all entries succeeded. A bulk API returns 200 even on partial failure."""
        if response.status // 100 != 2:
            return False
        return not (
            self.is_bulk_api and json.loads(response.body or "{}").get("errors")
        )


def post(
    request: Request,
    endpoint: Endpoint,
    transport: Transport,
    retry_policy: RetryPolicy,
) -> Response:
    """Send ``request`` with retries, raising if all attempts fail. Both sinks are idempotent."""
    last_error = "no attempt was allowed"
    for attempt in range(retry_policy.attempts):
        if attempt:
            time.sleep(retry_policy.pause_seconds * 2 ** (attempt - 1))
        try:
            response = transport(request)
        except (OSError, HTTPException) as error:
            last_error = repr(error)
            continue
        if endpoint.accepts(response):
            return response
        last_error = f"status {response.status}: {response.body[:500]!r}"
    raise DeliveryError(f"{endpoint.url} refused request {request.name}: {last_error}")
