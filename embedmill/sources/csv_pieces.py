"""Read CSV in parallel, applying the same `csv_syntax` rules regardless of where it is split.

Fields may contain line breaks and stray quotes, so record boundaries cannot be found by seeking to
the next line or counting quotes. A prefix scan (see `blocks`) finds the boundaries and the number
of records preceding each.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.sources.blocks import Blocks, Transition, read_piece, with_piece_content
from embedmill.sources.csv_syntax import BLANK, LINE_START, STATES, CsvBuffer
from embedmill.sources.files import Files
from embedmill.sources.tables import CORPUS_FIELDS

# Added to the `csv_syntax` state once the header has ended.
PAST_HEADER_OFFSET = len(STATES)
RECORD_COLUMNS = ["pos", "n_fields", "ends_in_quoting", *CORPUS_FIELDS]


def scan_records(listing: DataFrame, *, one_text: bool = False) -> DataFrame:
    """Return `RECORD_COLUMNS` for each record in the listed files, in order, shuffling no text.

    Each file starts with a header, unless `one_text` is set, in which case the files are
    consecutive chunks of a single CSV split at arbitrary bytes. Headers have a null `pos`; data
    records are numbered from 0.
    """
    blocks = Blocks(listing).scan(
        partial(_count_records, one_text=one_text), each_file=False
    )
    pieces = blocks.pieces([] if one_text else ["file_path"])
    fields = ", ".join(f"{name} binary" for name in CORPUS_FIELDS)
    schema = f"pos bigint, n_fields int, ends_in_quoting boolean, {fields}"
    records = pieces.select("state", "before", "at_cut", "parts").mapInArrow(
        _parse_pieces, schema
    )
    return records.withColumns(
        {name: F.col(name).cast("string") for name in CORPUS_FIELDS}
    )


def read_pieces(listing: DataFrame, header: str) -> DataFrame:
    """Expand a listing to one row per piece of each file, adding `piece` and `content` columns.

    Each piece contains complete records and is identified by its starting byte offset. `header` is
    prepended to every piece except the first of each file.
    """
    pieces = with_piece_content(Blocks(listing).scan(_find_line_feeds).pieces())
    prefix = F.when(F.col("at_cut"), F.lit(header.encode())).otherwise(F.lit(b""))
    content = F.concat(prefix, "content").alias("content")
    return pieces.select(*listing.columns, F.expr("parts[0].start AS piece"), content)


def _count_records(content: bytes, block: dict, one_text: bool) -> list[Transition]:
    is_eof = not one_text and block["offset"] + block["length"] == block["n_bytes"]

    def adjust_for_header(transition: Transition, is_past_header: bool) -> Transition:
        n_records = transition.count + (
            is_eof and transition.exit not in (LINE_START, BLANK)
        )
        state = transition.exit + PAST_HEADER_OFFSET * (is_past_header or n_records > 0)
        cut = None if is_eof and block["offset"] == 0 else transition.cut
        return Transition(
            LINE_START if is_eof else state,
            max(0, n_records - (not is_past_header)),
            cut,
        )

    transitions = list(map(CsvBuffer(content).step, STATES))
    return [
        adjust_for_header(t, is_past_header)
        for is_past_header in (False, True)
        for t in transitions
    ]


def _find_line_feeds(content: bytes, block: dict) -> list[Transition]:
    if block["length"] == block["n_bytes"]:
        return [Transition(LINE_START)] * len(STATES)
    buffer = CsvBuffer(content)
    results = zip(map(buffer.step, STATES), map(buffer.first_line_feed, STATES))
    return [
        Transition(transition.exit, int(cut is not None), cut)
        for transition, cut in results
    ]


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = Files()
    for piece in (piece for batch in batches for piece in batch.to_pylist()):
        columns = CsvBuffer(read_piece(files, piece["parts"])).records(
            len(CORPUS_FIELDS)
        )
        # A piece starts either with a header or after the first record boundary in its first block.
        start_index = (
            int(piece["state"] >= PAST_HEADER_OFFSET) if piece["at_cut"] else -1
        )
        row_indices = np.arange(len(columns[0])) + start_index
        positions = pa.array(piece["before"] + row_indices, mask=row_indices < 0)
        yield pa.record_batch([positions, *columns], RECORD_COLUMNS)
