"""Test the real HTTP client against an in-memory fake socket."""

from __future__ import annotations

import http.client
import io

import pytest

from lakecourier.sources import http as client
from lakecourier.sources.http import HttpTransport, Request

OK_RESPONSE = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nContent-Length: 2\r\n\r\nhi'
TOO_LARGE_RESPONSE = b"HTTP/1.1 413 Too Large\r\nContent-Length: 0\r\n\r\n"
# The signature is a dummy value.
URL = "http://store.invalid:80/b/a/../c%20d?X-Amz-Signature=made-up"


class MemorySocket:
    def __init__(self, reply: bytes, send_error: Exception | None):
        self.reply = reply
        self.send_error = send_error
        self.sent = b""

    def sendall(self, data):
        if self.send_error:
            raise self.send_error
        self.sent += data

    def makefile(self, mode):
        return io.BytesIO(self.reply)

    def close(self):
        pass


class MemorySocketTransport(HttpTransport):
    def __init__(self, reply: bytes = OK_RESPONSE, send_error: Exception | None = None):
        super().__init__()
        self.script = (reply, send_error)
        self.sockets = []

    def connect(self, scheme, host):
        connection = super().connect(scheme, host)
        connection.sock = MemorySocket(*self.script)
        self.sockets.append(connection.sock)
        return connection


def test_signed_request_is_sent_unmodified():
    with MemorySocketTransport() as transport:
        response = transport.send(
            Request("PUT", URL, {"Content-Length": "5"}, io.BytesIO(b"hello"))
        )
    head, _, body = transport.sockets[0].sent.partition(b"\r\n\r\n")
    assert head.startswith(b"PUT /b/a/../c%20d?X-Amz-Signature=made-up HTTP/1.1\r\n")
    assert b"Host: store.invalid:80" in head and b"chunked" not in head
    assert (body, response.body, response.headers["etag"]) == (b"hello", b"hi", '"1"')


def test_body_without_content_length_uses_chunked_encoding():
    transport = MemorySocketTransport()
    transport.send(Request("PUT", URL, {}, io.BytesIO(b"hello")))
    head, _, body = transport.sockets[0].sent.partition(b"\r\n\r\n")
    assert b"Transfer-Encoding: chunked" in head
    assert body == b"5\r\nhello\r\n0\r\n\r\n"


@pytest.mark.parametrize(
    ("reply", "idle_s", "n_sockets"),
    [(OK_RESPONSE, 60, 1), (OK_RESPONSE, -1, 2), (TOO_LARGE_RESPONSE, 60, 2)],
)
def test_connection_is_reused_unless_stale_or_failed(
    monkeypatch, reply, idle_s, n_sockets
):
    monkeypatch.setattr(client, "MAX_IDLE_S", idle_s)
    transport = MemorySocketTransport(reply)
    for _ in range(2):
        transport.send(Request("GET", URL))
    assert len(transport.sockets) == n_sockets


def test_error_status_is_returned_after_broken_pipe():
    assert (
        MemorySocketTransport(TOO_LARGE_RESPONSE, BrokenPipeError())
        .send(Request("PUT", URL, {}, b"x"))
        .status
        == 413
    )


@pytest.mark.parametrize(
    "transport",
    [
        MemorySocketTransport(b""),
        MemorySocketTransport(b"no HTTP at all\r\n"),
        MemorySocketTransport(OK_RESPONSE, TimeoutError(URL)),
    ],
)
def test_errors_do_not_leak_presigned_url(transport):
    with pytest.raises(ConnectionError, match="store.invalid") as exc_info:
        transport.send(Request("PUT", URL, {}, b"x"))
    assert "made-up" not in str(exc_info.value) and exc_info.value.__suppress_context__


def test_https_connection_uses_tls_and_timeout():
    connection = HttpTransport(timeout=7).connect("https", "store.invalid:8443")
    assert isinstance(connection, http.client.HTTPSConnection)
    assert (connection.port, connection.timeout) == (8443, 7)
