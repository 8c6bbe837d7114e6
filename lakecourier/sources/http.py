"""The HTTP client that tasks use to access object stores and APIs."""

from __future__ import annotations

import http.client
import random
import time
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple, Protocol, Self
from urllib.parse import urlsplit

# Servers close idle connections after a few seconds, so older connections are not reused.
MAX_IDLE_S = 2.0
SEND_CHUNK_BYTES = 1 << 20
# Maximum number of attempts for an idempotent object store request.
MAX_STORE_ATTEMPTS = 3
BACKOFF_S = 0.25


class Request(NamedTuple):
    """A file body without a Content-Length header is sent in chunks."""

    method: str
    url: str
    headers: Mapping[str, str] = {}
    body: bytes | BinaryIO | None = None


class Response(NamedTuple):
    """An HTTP response. Header names are lowercase."""

    status: int
    body: bytes = b""
    headers: Mapping[str, str] = {}

    @property
    def ok(self) -> bool:
        return 200 <= self.status < 300

    @property
    def is_busy(self) -> bool:
        """Whether the status is retryable (429 or 5xx)."""
        return self.status == 429 or 500 <= self.status < 600


class Transport(Protocol):
    """Interface for sending requests. Each task gets its own copy and keeps it open while running."""

    def __enter__(self) -> Self: ...

    def __exit__(self, *exc_info: object) -> None: ...

    def send(self, request: Request) -> Response:
        """Send a request, raising `OSError` if no response is received."""


def backoff_delay(attempt: int, base_delay_s: float) -> float:
    """Return an exponential backoff delay, with jitter so throttled tasks do not retry together."""
    return base_delay_s * 2 ** (attempt - 1) * random.uniform(1, 2)


def with_retries(send: Callable[[], Response]) -> Response:
    """Retry on connection errors and retryable statuses, up to `MAX_STORE_ATTEMPTS` attempts."""
    for attempt in range(1, MAX_STORE_ATTEMPTS):
        with suppress(ConnectionError):
            if not (response := send()).is_busy:
                return response
        time.sleep(backoff_delay(attempt, BACKOFF_S))
    return send()


class HttpTransport:
    """HTTP and HTTPS transport with one keep-alive connection per host and task.

    `timeout` applies to each socket operation, not the whole request, so large uploads can finish.
    """

    def __init__(self, timeout: float = 120.0):
        self.timeout = timeout
        self._idle: dict[tuple[str, str], tuple[http.client.HTTPConnection, float]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._idle:
            _, (connection, _) = self._idle.popitem()
            connection.close()

    def send(self, request: Request) -> Response:
        url = urlsplit(request.url)
        # Send the path exactly as it was signed, without normalizing `..` or `//`.
        target = (url.path or "/") + (f"?{url.query}" if url.query else "")
        connection = self._take_connection(url.scheme, url.netloc)
        try:
            # A server that rejects an upload may disconnect early but still send an error response.
            with suppress(BrokenPipeError, ConnectionResetError):
                headers = {"Host": url.netloc, **request.headers}
                connection.request(request.method, target, request.body, headers)
            raw_response = connection.getresponse()
            headers = {name.lower(): value for name, value in raw_response.getheaders()}
            response = Response(raw_response.status, raw_response.read(), headers)
        except (OSError, http.client.HTTPException, ValueError) as error:
            connection.close()
            # Drop the original message, which could leak credentials from the URL or a header.
            raise ConnectionError(
                f"{type(error).__name__} talking to {url.hostname}"
            ) from None
        if response.ok:
            self._idle[url.scheme, url.netloc] = connection, time.monotonic()
        else:
            connection.close()
        return response

    def connect(self, scheme: str, host: str) -> http.client.HTTPConnection:
        """Create a connection. Override this to use a proxy or custom CA certificates."""
        connection_cls = (
            http.client.HTTPSConnection
            if scheme == "https"
            else http.client.HTTPConnection
        )
        return connection_cls(host, timeout=self.timeout, blocksize=SEND_CHUNK_BYTES)

    def _take_connection(self, scheme: str, host: str) -> http.client.HTTPConnection:
        if (scheme, host) in self._idle:
            connection, idle_since = self._idle.pop((scheme, host))
            if time.monotonic() - idle_since <= MAX_IDLE_S:
                return connection
            connection.close()
        return self.connect(scheme, host)
