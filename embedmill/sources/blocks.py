"""Split large text files across tasks when parsing a byte depends on all preceding bytes.

A small state machine determines whether a line break ends a CSV record, or a comma ends a JSON
value. Each block of a file is read once and yields a `Transition` for every possible start state.
Transitions are composed, first within a task's segment and then across segments, and this prefix
scan resolves each block's actual start state. The text is then split into pieces that tasks can
parse independently. Only transitions and byte ranges are shuffled, never the text.

A *listing* is a DataFrame with the columns `file_path` (must be fully qualified) and `n_bytes`.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from embedmill.batches import add_columns, extend_schema
from embedmill.scratch import materialize, create_scratch_folder, stage
from embedmill.sizing import MAX_TASKS, MIB, TASK_BYTES, task_count
from embedmill.sources.files import Files

# Intermediate arrays use roughly 20 times the block size.
BLOCK_BYTES = 4 * MIB
# Opening a file takes about as long as reading this many bytes.
FILE_COST_BYTES = MIB // 4
SCANNED = ("segment", "state", "before", "after", "cut")
WAY = "struct<exit int, is_restarted boolean, after bigint, state int, before bigint, cut bigint>"


class Transition(NamedTuple):
    """A block's `exit` state, `count` increment and first split point (`cut`) for a start state."""

    exit: int
    count: int = 0
    cut: int | None = None


class _Way(NamedTuple):
    """A segment's transitions composed up to and including one block.

    Counts are relative to the segment start, and become absolute once a new file resets them.
    """

    exit: int
    is_restarted: bool = False
    after: int = 0
    state: int = 0
    before: int = 0
    cut: int | None = None

    def then(self, transition: Transition) -> "_Way":
        after = self.after + transition.count
        return _Way(
            transition.exit,
            self.is_restarted,
            after,
            self.exit,
            self.after,
            transition.cut,
        )


# Maps a block's bytes and metadata row to its transitions, indexed by start state.
StateMachine = Callable[[bytes, dict], Sequence[Transition]]


class Blocks:
    """A listing's files divided into blocks; `rows` holds each block's `offset` and `length`."""

    def __init__(self, listing: DataFrame):
        cost_bytes = (
            listing.agg(F.sum(F.col("n_bytes") + FILE_COST_BYTES)).first()[0] or 1
        )
        cores = listing.sparkSession.sparkContext.defaultParallelism
        min_tasks = min(
            cores, math.ceil(cost_bytes / min(BLOCK_BYTES, FILE_COST_BYTES))
        )
        self._n_tasks = min(
            MAX_TASKS, max(min_tasks, math.ceil(cost_bytes / TASK_BYTES))
        )
        offsets = (
            f"explode(sequence(0L, greatest(n_bytes - 1, 0), {BLOCK_BYTES}L)) AS offset"
        )
        length = F.least(F.col("n_bytes") - F.col("offset"), F.lit(BLOCK_BYTES))
        self.rows = listing.selectExpr("*", offsets).withColumn("length", length)

    def scan(self, machine: StateMachine, *, each_file: bool = True) -> "Blocks":
        """Run `machine` from state 0 and count 0, per file or across all files in path order.

        Adds each block's start `state`, the running count `before` and `after` it, and its split
        point `cut`. These columns are available to the state machine of a subsequent scan.
        """
        sort_keys = ["file_path", "offset"]
        sorted_df = self.rows.repartitionByRange(
            self._n_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        schema = extend_schema(
            self.rows, f"segment int, ways array<{WAY}>", without=SCANNED
        )
        scan_segment = partial(
            _walk, machine=machine, each_file=each_file, layout=to_arrow_schema(schema)
        )
        scanned_df = stage(sorted_df.mapInArrow(scan_segment, schema))

        # There is one segment per task, so the global group has at most `MAX_TASKS` rows.
        segment_ends = scanned_df.groupBy("segment").agg(
            F.max_by("ways", F.struct(*sort_keys)).alias("ways")
        )
        start_states = segment_ends.groupBy().applyInArrow(
            _resolve_segment_states, "segment int, entry bigint, earlier bigint"
        )
        resolved_df = scanned_df.join(F.broadcast(start_states), "segment")
        self.rows = resolved_df.withColumn("way", F.expr("ways[entry]")).selectExpr(
            "* EXCEPT (ways, way, entry, earlier)",
            "way.state",
            *(
                f"way.{name} + IF(way.is_restarted, 0, earlier) AS {name}"
                for name in ("before", "after")
            ),
            "way.cut",
        )
        return self

    def pieces(self, by: Sequence[str] = ("file_path",)) -> DataFrame:
        """Return the pieces between the last scan's split points, sorted and partitioned by task.

        A block is split only if it increments the count. No piece spans multiple values of the `by`
        columns. Each piece has the columns of its first block, `at_cut` (whether it starts at that
        block's split point) and `parts` (its byte ranges).
        """
        byte_ranges = self.rows.selectExpr(
            "struct(*) AS block",
            """stack(2, before, offset, coalesce(cut, length), false,
                        after, offset + cut, length - cut, true) AS (key, start, n, at_cut)""",
        )
        byte_range = F.struct("block.file_path", "start", "n", "at_cut")
        grouped = byte_ranges.where("n IS NOT NULL").groupBy(
            *(f"block.{name}" for name in by), "key"
        )
        pieces = grouped.agg(
            F.min_by("block", byte_range).alias("block"),
            F.sort_array(F.collect_list(byte_range)).alias("parts"),
        )
        pieces = pieces.selectExpr("block.*", "parts[0].at_cut AS at_cut", "parts")
        partitioned_df = pieces.repartitionById(self._n_tasks, "segment")
        return partitioned_df.sortWithinPartitions("file_path", "offset", "at_cut")


def read_piece(files: Files, parts: Sequence[dict]) -> bytes:
    """Read and concatenate the byte ranges (`parts`) of a piece."""
    return b"".join(
        files.read(p["file_path"], p["n"], p["start"])[0] for p in parts if p["n"]
    )


def with_piece_content(pieces: DataFrame) -> DataFrame:
    """Add a `content` column with the bytes of each piece."""

    def read_content(batch: pa.RecordBatch) -> list[list[bytes]]:
        return [[read_piece(Files(), batch["parts"][0].as_py())]]

    return add_columns(pieces, read_content, "content binary", batch_rows=lambda _: 1)


def spill_in_order(pieces: DataFrame, order_by: str) -> DataFrame:
    """Sort by `order_by`, concatenate `content` into scratch files and return their listing."""
    folder = create_scratch_folder(pieces.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Files()
        path = f"{folder}/{TaskContext.get().partitionId():05d}"
        files.write_pieces(
            path, (value.as_buffer() for batch in batches for value in batch[0])
        )
        yield pa.record_batch(
            {"file_path": [path], "n_bytes": [files.read(path, 0)[1]]}
        )

    sorted_df = pieces.repartitionByRange(
        task_count(pieces), order_by
    ).sortWithinPartitions(order_by)
    contents = sorted_df.selectExpr("coalesce(binary(content), X'')")
    return materialize(
        contents.mapInArrow(write_partition, "file_path string, n_bytes bigint")
    )


def _walk(
    batches: Iterator[pa.RecordBatch],
    machine: StateMachine,
    each_file: bool,
    layout: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Add `ways` to each block: one composed transition per possible segment start state."""
    files, segment, prefixes = Files(), TaskContext.get().partitionId(), None
    for batch in batches:
        blocks = batch.to_pylist()
        for block in blocks:
            content, _ = files.read(
                block["file_path"], block["length"], block["offset"]
            )
            transitions = machine(content, block)
            if each_file and block["offset"] == 0:
                prefixes = [_Way(0, is_restarted=True)] * len(transitions)
            prefixes = [
                prefix.then(transitions[prefix.exit])
                for prefix in prefixes or map(_Way, range(len(transitions)))
            ]
            block.update(segment=segment, ways=prefixes)
        yield pa.RecordBatch.from_pylist(blocks, layout)


def _resolve_segment_states(ends: pa.Table) -> pa.Table:
    """Return each segment's start state and the running count from preceding segments."""
    ends = ends.sort_by("segment")
    states = [0]
    counts = [0]
    for transitions in ends["ways"]:
        transition = transitions[states[-1]].as_py()
        states.append(transition["exit"])
        counts.append(
            transition["after"] + (0 if transition["is_restarted"] else counts[-1])
        )
    return pa.table(
        {"segment": ends["segment"], "entry": states[:-1], "earlier": counts[:-1]}
    )
