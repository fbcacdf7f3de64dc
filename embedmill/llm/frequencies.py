"""Distributed lookup of global key frequencies, using few messages per task.

If every task queried every counting node directly, the number of messages would be quadratic in
the data size. Requests are routed through a butterfly network instead: each node merges its
incoming requests and forwards them to at most `FAN_OUT` nodes, one per key range. The last level
computes the counts, and responses follow the same route back. Hot keys are therefore
pre-aggregated at every level and do not overload any node.

A request holds the low bits of sorted keys with a count each; its response holds one byte per key.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from embedmill.llm.texts import from_flat_bytes, to_flat_bytes

FAN_OUT = 256
# Each node counts keys in 2**SLOT_BITS slots. Collisions overestimate frequencies, but every
# requester sees the same estimate.
SLOT_BITS = 23
MESSAGE = "asker bigint, asked bigint, content binary"


@dataclass(frozen=True)
class Butterfly:
    """A butterfly network in which each of the `n_levels` hops replaces one digit of a node id."""

    fan_out: int
    n_levels: int

    @classmethod
    def spanning(cls, n_nodes: int) -> "Butterfly":
        """Return the network with the fewest levels that has at least `n_nodes` nodes per level."""
        n_levels = max(1, math.ceil(math.log(n_nodes, FAN_OUT)))
        return cls(math.ceil(n_nodes ** (1 / n_levels)), n_levels)

    @property
    def n_nodes(self) -> int:
        """The number of nodes per level, which is also the number of requesters."""
        return self.fan_out**self.n_levels

    def ask(self, asker: int, hashes: np.ndarray) -> pa.Table:
        """Build a node's frequency requests for its 64-bit hashes, in the `MESSAGE` schema."""
        return self._hand_on(
            0, asker, *np.unique(self._keys(hashes), return_counts=True)
        )

    def answer(self, requests: DataFrame, level: int = 1) -> GroupedData:
        """Return the responses to all nodes' requests, grouped by `asker`."""
        by_receiver = requests.groupBy("asked")
        if level == self.n_levels:
            return by_receiver.applyInArrow(
                _wrap_without_key(self._count), MESSAGE
            ).groupBy("asker")
        merged = by_receiver.applyInArrow(
            _wrap_without_key(partial(self._merge, level)), MESSAGE
        )
        cogrouped = by_receiver.cogroup(self.answer(merged, level + 1))
        relayed = cogrouped.applyInArrow(
            lambda req, resp: self._relay(level, req, resp), MESSAGE
        )
        return relayed.groupBy("asker")

    def ranks(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a one-byte rank per requested hash: 0 if unique, higher if more frequent."""
        return _concat_responses_by_key(responses)[
            np.unique(self._keys(hashes), return_inverse=True)[1]
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % self._span(0)

    def _span(self, level: int) -> int:
        """Return the size of the key range owned by a node at this level."""
        return self.fan_out ** (self.n_levels - level) << SLOT_BITS

    def _entry_bytes(self, level: int) -> int:
        return 1 + math.ceil((self._span(level) - 1).bit_length() / 8)

    def _hand_on(
        self, level: int, node: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        digits, remainders = np.divmod(keys.view(np.int64), self._span(level + 1))
        entries = remainders << 8 | np.minimum(counts, 255)
        width = self._entry_bytes(level + 1)
        data = (
            entries.astype("<i8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, :width]
            .ravel()
        )
        starts = np.flatnonzero(np.diff(digits, prepend=-1))
        stride = self.fan_out**level
        receivers = node + (digits[starts] - node // stride % self.fan_out) * stride
        offsets = np.append(starts, len(keys)) * width
        return _build_messages(np.full(len(receivers), node), receivers, data, offsets)

    def _read(self, level: int, requests: pa.Table) -> tuple[np.ndarray, ...]:
        """Decode requests into flat keys and counts, plus the offsets that delimit each request."""
        data, offsets = to_flat_bytes(requests["content"].combine_chunks())
        width = self._entry_bytes(level)
        entries = (
            np.pad(data.reshape(-1, width), ((0, 0), (0, 8 - width)))
            .view("<i8")
            .ravel()
        )
        return entries >> 8, entries & 0xFF, offsets // width

    def _merge(self, level: int, requests: pa.Table) -> pa.Table:
        keys, counts, _ = self._read(level, requests)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        return self._hand_on(level, requests["asked"][0].as_py(), unique_keys, totals)

    def _count(self, requests: pa.Table) -> pa.Table:
        keys, counts, offsets = self._read(self.n_levels, requests)
        totals = np.zeros(1 << SLOT_BITS, np.uint32)
        np.add.at(totals, keys, counts.astype(np.uint32))
        ranks = np.ceil(4 * np.log2(totals[keys])).astype(np.uint8)
        return _build_messages(requests["asker"], requests["asked"], ranks, offsets)

    def _relay(self, level: int, requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _, offsets = self._read(level, requests)
        ranks = _concat_responses_by_key(responses)[
            np.unique(keys, return_inverse=True)[1]
        ]
        return _build_messages(requests["asker"], requests["asked"], ranks, offsets)


def _wrap_without_key(func: Callable[[pa.Table], pa.Table]) -> Callable:
    """Wrap a method so that Spark does not count `self` as a parameter and pass the group key."""
    return lambda table: func(table)


def _concat_responses_by_key(responses: pa.Table) -> np.ndarray:
    return to_flat_bytes(responses.sort_by("asked")["content"].combine_chunks())[0]


def _build_messages(askers, asked, data: np.ndarray, offsets: np.ndarray) -> pa.Table:
    content = pc.cast(from_flat_bytes(data, offsets, pa.large_binary()), pa.binary())
    return pa.table({"asker": askers, "asked": asked, "content": content})
