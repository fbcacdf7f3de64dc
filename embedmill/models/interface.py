"""The embedding model protocol, with reply validation, timeouts and retries."""

import random
import signal
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from threading import current_thread, main_thread
from typing import NamedTuple, Protocol

import numpy as np

DEFAULT_DIM = 3072
CALL_TIMEOUT_SECONDS = 600.0
# Grace period for an interrupted call to clean up before it is interrupted again.
INTERRUPT_INTERVAL_SECONDS = 1.0


@dataclass(frozen=True)
class Request:
    """A single model request. `start` is the chunk's first position, used for tracing."""

    inputs: Sequence[str]
    dim: int
    start: int = 0
    attempt: int = 1
    timeout: float = CALL_TIMEOUT_SECONDS


class EmbeddingModel(Protocol):
    """A picklable model; each task gets its own copy and may create a client lazily."""

    name: str

    def embed(self, request: Request) -> Sequence[Sequence[float]]:
        """Return one vector of `request.dim` elements for each input, in order, or raise."""


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt and time limits per chunk. If `sleep` is false, backoff is recorded but skipped."""

    attempts: int = 3
    time_limit: float = CALL_TIMEOUT_SECONDS
    sleep: bool = True

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.time_limit <= 0:
            raise ValueError(
                "a retry policy needs at least one attempt and a positive time limit"
            )

    def wait_after(self, attempt: int) -> float:
        """Return a backoff of 1, 2, 4... seconds, with up to 1s of jitter to stagger retries."""
        return 2.0 ** (attempt - 1) + random.random()


class Reply(NamedTuple):
    """The result of a request: either a matrix of `vectors` or the last `error`."""

    vectors: np.ndarray | None
    attempts: int
    error: str | None
    wait_seconds: float


def build_probe_request(dim: int) -> Request:
    """Return a minimal health-check request that any working model accepts."""
    return Request(["ping"], dim)


def send(model: EmbeddingModel, request: Request, policy: RetryPolicy) -> Reply:
    """Call the model until it returns a valid reply or the retry policy is exhausted."""
    deadline = time.monotonic() + policy.time_limit
    attempt = 1
    total_wait = 0.0
    remaining = policy.time_limit
    while True:
        vectors, error = _try_once(
            model, replace(request, attempt=attempt, timeout=remaining)
        )
        backoff = policy.wait_after(attempt)
        remaining = deadline - time.monotonic() - backoff
        if error is None or attempt == policy.attempts or remaining <= 0:
            return Reply(vectors, attempt, error, total_wait)
        if policy.sleep:
            time.sleep(backoff)
        attempt = attempt + 1
        total_wait = total_wait + backoff


def _try_once(
    model: EmbeddingModel, request: Request
) -> tuple[np.ndarray | None, str | None]:
    """Return validated vectors or an error message; a model exception fails only its own chunk."""
    try:
        vectors = np.asarray(_call_with_timeout(model, request), np.float64)
    except Exception as error:
        return None, str(error) or type(error).__name__
    expected_shape = (len(request.inputs), request.dim)
    if vectors.shape != expected_shape:
        return None, f"expected vectors of shape {expected_shape}, got {vectors.shape}"
    if not np.isfinite(vectors).all():
        return None, "the reply holds elements that are missing or not finite"
    return vectors, None


class _ModelCallTimeout(BaseException):
    """Aborts a model call; as a `BaseException`, it bypasses a client's `except Exception`."""


def _call_with_timeout(
    model: EmbeddingModel, request: Request
) -> Sequence[Sequence[float]]:
    """Call the model and interrupt it on timeout, so that no call outlives its request.

    Only the main thread, where every task runs, can be interrupted. On other threads, and in native
    code that never returns to Python, the model must enforce `request.timeout` itself.
    """
    if current_thread() is not main_thread() or not hasattr(signal, "setitimer"):
        return model.embed(request)

    def raise_timeout(*_) -> None:
        raise _ModelCallTimeout

    previous_handler = signal.signal(signal.SIGALRM, raise_timeout)
    try:
        try:
            signal.setitimer(
                signal.ITIMER_REAL, request.timeout, INTERRUPT_INTERVAL_SECONDS
            )
            return model.embed(request)
        finally:
            signal.setitimer(signal.ITIMER_REAL, 0)
    except _ModelCallTimeout:
        raise TimeoutError("Request timed out.") from None
    finally:
        signal.signal(signal.SIGALRM, previous_handler)
