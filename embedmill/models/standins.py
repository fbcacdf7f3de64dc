"""Deterministic mock models for dry runs at no cost. Their vectors have no semantic meaning."""

import base64
import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from embedmill.functions.geometry import normalize_rows
from embedmill.models.hosted import HostedModel
from embedmill.models.interface import EmbeddingModel, Request

try:
    # Python's built-in MD5 has half the setup cost of OpenSSL's, and setup dominates short inputs.
    from _md5 import md5
except ImportError:
    from hashlib import md5

MAX_INPUT_LENGTH = 8192


@dataclass(frozen=True)
class DigestModel:
    """Derives vectors from MD5, so that any tool, including SQL, can verify them exactly.

    Element j is `(u - 32767.5) / 32768`, where u is the first 16 bits of
    `MD5(hex(MD5(name + ":" + input)) + ":" + j)`. If `max_length` is set, any request containing a
    longer input is rejected without identifying that input, as real models do.
    """

    name: str = "m1"
    max_length: int | None = None

    def embed(self, request: Request) -> np.ndarray:
        """Return a matrix with one vector per input."""
        if (
            self.max_length is not None
            and max(map(len, request.inputs)) > self.max_length
        ):
            raise ValueError("Error code: 400 - input too long")
        suffixes = [b":%d" % index for index in range(request.dim)]
        digests = []
        for text in request.inputs:
            seed = md5(f"{self.name}:{text}".encode()).hexdigest().encode()
            digests.append(
                b"".join([md5(seed + suffix).digest() for suffix in suffixes])
            )
        values = np.frombuffer(b"".join(digests), ">u2").reshape(
            len(digests), request.dim, -1
        )
        return (values[:, :, 0] - 32767.5) / 32768


@dataclass(frozen=True)
class UnreliableModel:
    """Wraps a model and injects a fixed cycle of faults to exercise the retry path.

    In each cycle of five chunks, the first succeeds, the second raises once, the third returns the
    wrong dimension twice, the fourth is always missing a vector and the fifth always raises.
    """

    model: EmbeddingModel
    chunk_size: int

    @property
    def name(self) -> str:
        """The name of the wrapped model."""
        return self.model.name

    def embed(self, request: Request) -> Sequence[Sequence[float]]:
        """Return valid or malformed vectors, or raise, depending on the chunk and attempt."""
        match request.start // self.chunk_size % 5, request.attempt:
            case (1, 1) | (4, _):
                raise ConnectionError("Connection error.")
            case (2, 1 | 2):
                return self.model.embed(replace(request, dim=request.dim + 1))
            case (3, _):
                return self.model.embed(request)[:-1]
        return self.model.embed(request)


@dataclass(frozen=True)
class OfflineService:
    """An in-process transport that simulates a hosted service without network access."""

    key: str = "offline"
    max_length: int = MAX_INPUT_LENGTH

    def model(self, name: str) -> HostedModel:
        """Return a hosted model that uses this service as its transport."""
        return HostedModel(
            "offline:", name, credential=lambda: self.key, transport=self
        )

    def __call__(
        self, url: str, headers: dict[str, str], body: bytes, timeout: float
    ) -> tuple[int, bytes]:
        payload = json.loads(body)
        if headers.get("Authorization") != f"Bearer {self.key}":
            return 401, b"unknown key"
        if max(map(len, payload["input"])) > self.max_length:
            return 400, b"input too long"
        n_bytes = 2 * payload["dimensions"]
        digests = [
            hashlib.shake_128(text.encode()).digest(n_bytes)
            for text in payload["input"]
        ]
        vectors = normalize_rows(
            np.frombuffer(b"".join(digests), "<i2").reshape(len(digests), -1)
        )
        entries = [
            {"index": index, "embedding": base64.b64encode(vector).decode()}
            for index, vector in enumerate(vectors.astype("<f4"))
        ]
        return 200, json.dumps({"data": entries}).encode()
