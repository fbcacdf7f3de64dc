"""Tests for the butterfly exchange of key frequencies: correctness and message fan-out."""

import numpy as np
import pyarrow as pa
import pytest

from embedmill.llm import frequencies
from embedmill.llm.frequencies import FAN_OUT, MESSAGE, Butterfly


def make_pack_hashes(pack_id: int) -> np.ndarray:
    """Return hashes sampled from a shared pool, plus one hash common to every pack."""
    pool = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    return np.append(
        np.random.default_rng(pack_id).choice(pool, 40 * (pack_id % 3)), pool[0]
    )


@pytest.mark.parametrize("fan_out, n_levels", [(30, 1), (6, 2), (3, 3)])
def test_every_pack_receives_global_frequencies(spark, monkeypatch, fan_out, n_levels):
    monkeypatch.setattr(frequencies, "FAN_OUT", fan_out)
    network = Butterfly.spanning(25)
    packs = spark.range(25).groupBy("id")

    def build_requests(pack: pa.Table) -> pa.Table:
        return network.ask(
            pack["id"][0].as_py(), make_pack_hashes(pack["id"][0].as_py())
        )

    def append_ranks(pack: pa.Table, responses: pa.Table) -> pa.Table:
        ranks = network.ranks(make_pack_hashes(pack["id"][0].as_py()), responses)
        return pack.append_column("ranks", [[ranks.tolist()]])

    responses = network.answer(packs.applyInArrow(build_requests, MESSAGE))
    ranks_by_pack = dict(
        packs.cogroup(responses)
        .applyInArrow(append_ranks, "id long, ranks array<long>")
        .collect()
    )
    all_hashes = np.concatenate([make_pack_hashes(pack_id) for pack_id in range(25)])
    assert network.n_levels == n_levels
    for pack_id in range(25):
        counts = (make_pack_hashes(pack_id)[:, None] == all_hashes).sum(axis=1)
        assert ranks_by_pack[pack_id] == np.ceil(4 * np.log2(counts)).tolist()


@pytest.mark.parametrize("n_packs", [200, 20_000, 2_000_000, 25_000_000])
def test_messages_per_node_are_bounded_at_any_scale(n_packs):
    network = Butterfly.spanning(n_packs)
    assert n_packs <= network.n_nodes < 1.1 * n_packs and network.n_levels <= 4
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    messages = network.ask(n_packs - 1, hashes)
    for level in range(1, network.n_levels + 1):
        assert (
            len(messages) <= FAN_OUT
            and max(messages["asked"].to_pylist()) < network.n_nodes
        )
        if level < network.n_levels:
            messages = network._merge(level, messages)
