"""Vectorized CSV parsing for a single block or piece.

A quote starts a quoted section only as a field's first character. Inside that section, two quotes
are an escaped quote, and a lone quote ends the section without ending the field. Other quotes and
all backslashes are literal. Outside quotes, a comma ends a field and LF or CR ends a record. Lines
containing only spaces and tabs are skipped.
"""

import numpy as np
import pyarrow as pa

from embedmill.sources.blocks import Transition

# `FIELD_START` also follows a closing quote, since another quote would resume the quoted section.
STATES = LINE_START, BLANK, FIELD_START, PLAIN, QUOTED = range(5)
QUOTE, COMMA, LF, CR, SPACE, TAB = b'",\n\r \t'


class CsvBuffer:
    """A buffer of CSV bytes with an index of its line breaks and runs of consecutive quotes."""

    def __init__(self, content: bytes):
        self._data = data = np.frombuffer(content, np.uint8)
        self._quotes = np.flatnonzero(data == QUOTE)
        run_starts = np.flatnonzero(np.diff(self._quotes, prepend=-2) > 1)
        self._runs, self._lengths = self._quotes[run_starts], np.diff(
            run_starts, append=len(self._quotes)
        )
        is_break = (data == LF) | (data == CR)
        self._breaks = np.flatnonzero(is_break)
        # Cumulative count of non-blank lines at each line break and at the end of the buffer.
        is_non_blank = np.append(~is_break & (data != SPACE) & (data != TAB), False)
        self._solid_lines = np.cumsum(
            np.logical_or.reduceat(is_non_blank, np.append(0, self._breaks))
        )

    def step(self, state: int) -> Transition:
        """Return the exit state, the number of completed records and the offset after the first."""
        starts_field, in_quotes = self._quoting(state)
        break_indices, is_record = self._lines(state, in_quotes)
        record_ends = self._breaks[break_indices[is_record[:-1]]]
        last_byte = self._data[-1] if len(self._data) else None
        if last_byte is None or in_quotes[-1]:
            state = state if last_byte is None else QUOTED
        elif not is_record[-1]:
            state = LINE_START if last_byte in (LF, CR) else BLANK
        else:
            is_closing_quote = last_byte == QUOTE and (
                in_quotes[-2] or starts_field[-1]
            )
            state = FIELD_START if is_closing_quote or last_byte == COMMA else PLAIN
        return Transition(
            state,
            len(record_ends),
            int(record_ends[0]) + 1 if len(record_ends) else None,
        )

    def first_line_feed(self, state: int) -> int | None:
        """Return the offset after the first unquoted LF that follows a record, or None."""
        break_indices, is_record = self._lines(state, self._quoting(state)[1])
        breaks = self._breaks[break_indices[np.cumsum(is_record[:-1]) > 0]]
        return next(
            (int(offset) + 1 for offset in breaks[self._data[breaks] == LF]), None
        )

    def records(self, n_columns: int) -> list[pa.Array | np.ndarray]:
        """Parse complete records into `n_fields`, an unclosed-quote flag and the leading fields.

        The first `n_columns` fields are returned. Missing or empty fields are null.
        """
        data, (starts_field, in_quotes) = self._data, self._quoting(LINE_START)
        delimiters = np.flatnonzero((data == COMMA) | (data == LF) | (data == CR))
        delimiters = delimiters[~in_quotes[np.searchsorted(self._runs, delimiters)]]
        n_literal_if_unquoted = np.where(
            starts_field, (self._lengths - 1) // 2, self._lengths
        )
        n_literal = np.where(in_quotes[:-1], self._lengths // 2, n_literal_if_unquoted)
        syntax_quotes = self._quotes[
            self._quotes >= np.repeat(self._runs + n_literal, self._lengths)
        ]

        field_ends = np.append(delimiters, len(data))
        offsets = np.append(
            0,
            field_ends
            - np.arange(len(field_ends))
            - np.searchsorted(syntax_quotes, field_ends),
        )
        buffers = map(
            pa.py_buffer,
            (offsets, np.delete(data, np.append(delimiters, syntax_quotes))),
        )
        fields = pa.Array.from_buffers(
            pa.large_binary(), len(field_ends), [None, *buffers]
        )
        is_record = self._lines(LINE_START, in_quotes)[1]
        first_fields = np.append(0, np.flatnonzero(data[delimiters] != COMMA) + 1)
        first_fields, n_fields = (
            first_fields[is_record],
            np.diff(first_fields, append=len(field_ends))[is_record],
        )

        def extract_column(column_index: int) -> pa.Array:
            field_indices = first_fields + np.minimum(column_index, n_fields - 1)
            is_null = (column_index >= n_fields) | (
                offsets[field_indices] == offsets[field_indices + 1]
            )
            return fields.take(pa.array(field_indices, mask=is_null)).cast(pa.binary())

        has_unclosed_quote = (first_fields + n_fields == len(field_ends)) & in_quotes[
            -1
        ]
        return [
            n_fields.astype(np.int32),
            has_unclosed_quote,
            *map(extract_column, range(n_columns)),
        ]

    def _quoting(self, state: int) -> tuple[np.ndarray, np.ndarray]:
        """Return which quote runs start a field, and the in-quotes flag before each and at the end.

        An even-length run leaves the flag unchanged. An odd-length run toggles it at the start of a
        field and clears it anywhere else.
        """
        starts_field = np.isin(self._data[self._runs - 1], (COMMA, LF, CR))
        starts_field[self._runs == 0] = state in (LINE_START, FIELD_START)
        is_odd = self._lengths % 2 == 1
        toggles = np.cumsum(np.append(state == QUOTED, is_odd & starts_field))
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, is_odd & ~starts_field)
        )
        return starts_field, (toggles - toggles_at_reset) % 2 == 1

    def _lines(
        self, state: int, in_quotes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of unquoted line breaks and whether a record precedes each and the end."""
        break_indices = np.flatnonzero(
            ~in_quotes[np.searchsorted(self._runs, self._breaks)]
        )
        is_record = (
            np.diff(self._solid_lines[np.append(break_indices, -1)], prepend=0) > 0
        )
        is_record[0] |= state not in (LINE_START, BLANK)
        return break_indices, is_record
