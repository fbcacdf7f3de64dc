"""HTTP client for hosted models that implement the common JSON embeddings API."""

import base64
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

from embedmill.models.interface import Request, RetryPolicy, send, build_probe_request

API_KEY_ENV_VAR = "EMBEDDING_API_KEY"
READ_BYTES = 1 << 16

Transport = Callable[[str, dict[str, str], bytes, float], tuple[int, bytes]]


def key_from_environment() -> str:
    """Read the API key at call time, so that it is never serialized into a task or query plan."""
    api_key = os.environ.get(API_KEY_ENV_VAR)
    if not api_key:
        raise PermissionError(
            f"set {API_KEY_ENV_VAR} for the application and its executors"
        )
    return api_key


def http_post(
    url: str, headers: dict[str, str], body: bytes, timeout: float
) -> tuple[int, bytes]:
    """Send a POST and return its status and body; `timeout` also covers reading a slow response."""
    deadline = time.monotonic() + timeout
    request = urllib.request.Request(url, body)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = bytearray()
        while data := response.read1(READ_BYTES):
            content += data
            if time.monotonic() > deadline:
                raise TimeoutError("Request timed out.")
        return response.status, bytes(content)


@dataclass(frozen=True)
class HostedModel:
    """Client for the model `name` at `url`. Override `transport` to use a proxy or a mock."""

    url: str
    name: str
    credential: Callable[[], str] = key_from_environment
    transport: Transport = http_post

    def embed(self, request: Request) -> list[np.ndarray]:
        """Send one request and return its vectors in input order."""
        payload = {
            "model": self.name,
            "input": list(request.inputs),
            "dimensions": request.dim,
            "encoding_format": "base64",
        }
        headers = {
            "Authorization": f"Bearer {self.credential()}",
            "Content-Type": "application/json",
        }
        body = json.dumps(payload).encode()
        status, content = self.transport(self.url, headers, body, request.timeout)
        if status != 200:
            raise ConnectionError(
                f"Error code: {status} - {content.decode(errors='replace')}"
            )
        entries = sorted(json.loads(content)["data"], key=itemgetter("index"))
        return [_decode_embedding(entry["embedding"]) for entry in entries]

    def check(self, dim: int, policy: RetryPolicy = RetryPolicy()) -> None:
        """Fail fast before a run if the API key is missing or a probe request is rejected."""
        self.credential()
        reply = send(self, build_probe_request(dim), policy)
        if reply.error is not None:
            raise ConnectionError(
                f"{self.url} did not embed a trial input: {reply.error}"
            )


def _decode_embedding(embedding: str | list[float]) -> np.ndarray:
    """Decode a vector from base64-encoded little-endian float32 or from a plain list."""
    if isinstance(embedding, str):
        return np.frombuffer(base64.b64decode(embedding), "<f4")
    return np.asarray(embedding, np.float64)
