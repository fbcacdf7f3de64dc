"""Tests for the retry policy and HTTP client. All API keys, URLs and errors are fake."""

import contextlib
import io
import json
import signal
import threading
import time
import urllib.error
import urllib.request

import pytest

from embedmill.models import (
    DigestModel,
    HostedModel,
    OfflineService,
    Request,
    RetryPolicy,
    UnreliableModel,
    send,
)
from embedmill.models.hosted import API_KEY_ENV_VAR

URL = "https://models.example.invalid/v1/embeddings"
NO_RETRY = RetryPolicy(attempts=1)


class FakeResponse(io.BytesIO):
    status = 200


class FixedResponseModel:
    name = "fixed"

    def __init__(self, response):
        self.answer = response

    def embed(self, request):
        return self.answer


@pytest.fixture
def sleeps(monkeypatch):
    """Install a fake clock that only advances on sleep, and return the recorded sleep durations."""
    durations = []
    clock = type(
        "Clock", (), {"sleep": durations.append, "monotonic": lambda: sum(durations)}
    )
    monkeypatch.setattr("embedmill.models.interface.time", clock)
    return durations


def test_digest_model_returns_known_values():
    assert DigestModel().embed(Request(["Alpha first text"], 4)).tolist() == [
        [
            0.4689178466796875,
            -0.9964141845703125,
            0.7739715576171875,
            0.1462249755859375,
        ]
    ]


@pytest.mark.parametrize(
    "chunk, attempts, success",
    [(0, 1, True), (1, 2, True), (2, 3, True), (3, 3, False), (4, 3, False)],
)
def test_backoff_increases_and_is_skipped_after_last_attempt(
    sleeps, chunk, attempts, success
):
    reply = send(
        UnreliableModel(DigestModel(), 1), Request(["a", "b"], 4, chunk), RetryPolicy()
    )
    assert reply.attempts == attempts
    assert (reply.error is None) == (reply.vectors is not None) == success
    assert [int(seconds) for seconds in sleeps] == [1, 2][: attempts - 1]
    assert reply.wait_seconds == pytest.approx(sum(sleeps))


def test_retries_stop_at_time_limit(sleeps):
    always_failing = Request(["a"], 4, start=4)
    reply = send(
        UnreliableModel(DigestModel(), 1),
        always_failing,
        RetryPolicy(99, time_limit=12),
    )
    assert reply.attempts == 4 and sum(sleeps) < 12


@pytest.mark.parametrize(
    "answer",
    [
        None,
        [],
        [[1, 2]],
        [[1, 2], [3]],
        [[1, 2], None],
        [[1, 2], [3, None]],
        [[1, 2], [3, "x"]],
    ],
)
def test_malformed_response_is_reported_as_error(answer):
    reply = send(FixedResponseModel(answer), Request(["a", "b"], 2), NO_RETRY)
    assert reply.vectors is None and reply.error


def test_client_passes_api_key_and_timeout_and_restores_input_order(monkeypatch):
    calls = []

    def fake_urlopen(request, timeout):
        calls.append(
            (request.get_header("Authorization"), json.loads(request.data), timeout)
        )
        data = [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": "AACAPw=="}]
        return FakeResponse(json.dumps({"data": data}).encode())

    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    reply = send(HostedModel(URL, "big"), Request(["a", "b"], 1), NO_RETRY)
    assert reply.vectors.tolist() == [[1], [2]]
    payload = {
        "model": "big",
        "input": ["a", "b"],
        "dimensions": 1,
        "encoding_format": "base64",
    }
    assert calls == [("Bearer made-up-key", payload, 600)]


def test_http_error_is_reported_with_status_code(monkeypatch):
    def raise_rate_limit_error(request, timeout):
        raise urllib.error.HTTPError(URL, 429, "", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    model = HostedModel(URL, "big", credential=lambda: "made-up-key")
    assert (
        send(model, Request(["a"], 1), NO_RETRY).error == "Error code: 429 - slow down"
    )


def test_slow_streaming_response_times_out(monkeypatch):
    class EndlessResponse(FakeResponse):
        def read1(self, size):
            time.sleep(0.01)
            return b" "

    monkeypatch.setattr(
        urllib.request, "urlopen", lambda request, timeout: EndlessResponse()
    )
    model = HostedModel(URL, "big", credential=lambda: "made-up-key")
    reply = send(model, Request(["a"], 1), RetryPolicy(time_limit=0.05))
    assert reply.error == "Request timed out."


def test_timeout_interrupts_client_that_swallows_exceptions_without_leaking_threads():
    class ExceptionSwallowingModel:
        def embed(self, request):
            while True:
                with contextlib.suppress(Exception):
                    time.sleep(60)

    threads = threading.enumerate()
    handler = signal.getsignal(signal.SIGALRM)
    reply = send(
        ExceptionSwallowingModel(), Request(["a"], 1), RetryPolicy(time_limit=0.05)
    )
    assert reply.error == "Request timed out." and set(threading.enumerate()) <= set(
        threads
    )
    assert signal.getsignal(signal.SIGALRM) == handler
    assert not any(signal.getitimer(signal.ITIMER_REAL))


def test_check_detects_missing_or_invalid_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    model = HostedModel(URL, "big", transport=OfflineService("right"))
    with pytest.raises(PermissionError, match=API_KEY_ENV_VAR):
        model.check(4, NO_RETRY)
    monkeypatch.setenv(API_KEY_ENV_VAR, "wrong")
    with pytest.raises(ConnectionError, match="401"):
        model.check(4, NO_RETRY)
    monkeypatch.setenv(API_KEY_ENV_VAR, "right")
    model.check(4, NO_RETRY)
