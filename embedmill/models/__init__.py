"""Embedding model interface, retry policy and built-in models."""

from embedmill.models.hosted import HostedModel
from embedmill.models.interface import EmbeddingModel, Reply, Request, RetryPolicy, send
from embedmill.models.standins import DigestModel, OfflineService, UnreliableModel

__all__ = [
    "DigestModel",
    "EmbeddingModel",
    "HostedModel",
    "OfflineService",
    "Reply",
    "Request",
    "RetryPolicy",
    "UnreliableModel",
    "send",
]
