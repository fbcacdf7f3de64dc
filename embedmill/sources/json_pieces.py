"""Split large JSON objects at array element boundaries, so that they can be parsed in parallel.

A first scan of `blocks` determines each block's nesting depth and whether it starts inside a
string. A second scan finds a split point: a comma between two objects in an array that is a
top-level member. Each piece is then completed to a standalone object, so that all pieces are valid
JSON if and only if the original document is.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.sources.blocks import Blocks, Transition, with_piece_content

# Key under which a piece stores the remainder of the array left open by the previous piece.
CONTINUATION_KEY = "_continued_list"
STATES = OUTSIDE, IN_STRING, ESCAPED = range(3)
IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b"{}[],:"))
DEPTH_DELTA = np.isin(np.arange(256), list(b"{[")).astype(int) - np.isin(
    np.arange(256), list(b"}]")
)


def read_json_pieces(listing_df: DataFrame) -> DataFrame:
    """Expand a file listing to one row per `piece` (its starting byte offset), with its `body`."""
    pieces_df = with_piece_content(
        Blocks(listing_df).scan(_track_depth).scan(_find_split_point).pieces()
    )
    body_sql = f"""concat(
        IF(at_cut, concat(binary('{{"{CONTINUATION_KEY}":['), substring(content, 2)), content),
        binary(IF(exists(parts, part -> part.start + part.n = n_bytes), '', ']}}')))"""
    piece = F.expr("parts[0].start AS piece")
    return pieces_df.select(
        *listing_df.columns, piece, F.expr(body_sql).cast("string").alias("body")
    )


def _track_depth(content: bytes, block: dict) -> list[Transition]:
    scans = (_find_structural_chars(content, state) for state in STATES)
    return [
        Transition(end_state, int(DEPTH_DELTA[chars].sum()))
        for _, chars, end_state in scans
    ]


def _find_split_point(content: bytes, block: dict) -> list[Transition]:
    offsets, chars, _ = _find_structural_chars(content, block["state"])
    depths = block["before"] + np.cumsum(DEPTH_DELTA[chars])
    is_boundary = (
        (chars[:-2] == ord("}")) & (chars[1:-1] == ord(",")) & (chars[2:] == ord("{"))
    )
    split_points = offsets[1:-1][is_boundary & (depths[1:-1] == 2)]
    return [
        Transition(0, 1, int(split_points[0])) if len(split_points) else Transition(0)
    ]


def _find_structural_chars(
    content: bytes, state: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the offsets and bytes of structural characters outside strings, and the end state."""
    if state == ESCAPED:
        content = b" " + content[1:]
    content = content.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    data = np.frombuffer(content, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    offsets = np.flatnonzero(IS_STRUCTURAL_CHAR[data])
    offsets = offsets[np.searchsorted(quotes, offsets) % 2 == (state != OUTSIDE)]
    if len(quotes) % 2 == (state != OUTSIDE):
        return offsets, data[offsets], OUTSIDE
    return offsets, data[offsets], ESCAPED if content.endswith(b"\\") else IN_STRING
