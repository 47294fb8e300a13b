"""Vectorized tracking of CSV quote state within a task.

A text segment either preserves, toggles, sets or clears the in-quotes state. Two flags encode this transition by
recording whether the segment ends inside quotes: `opens` if it starts outside them, and `stays` if it starts inside.
The same prefix scan therefore works for both the quotes in a line and the byte ranges of a file.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def scan_quote_states(
    opens: ArrayLike, stays: ArrayLike, starts_in_quotes: bool
) -> np.ndarray:
    """Return the in-quotes state before each consecutive segment and after the last one."""
    opens, stays = (
        np.concatenate([[starts_in_quotes], flags]) for flags in (opens, stays)
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return (opens ^ toggle_parity)[last_reset_index] ^ toggle_parity


@dataclass(frozen=True)
class QuoteRuns:
    """Odd-length quote runs: `start_field` flags those starting a field; `before` counts those before each line break.

    An even-length run preserves the state. An odd-length run closes a quoted field, or opens one only at a field's start.
    """

    start_field: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, separator: str) -> "QuoteRuns":
        """Find the odd-length quote runs in one or more lines."""
        terminated_lines = pc.binary_join_element_wise(
            lines.cast(pa.string()), "", "\n"
        )
        line_ends = np.cumsum(pc.binary_length(terminated_lines).to_numpy())
        text_bytes = np.frombuffer(
            terminated_lines.buffers()[2], np.uint8, line_ends[-1]
        )
        quote_offsets = np.flatnonzero(text_bytes == ord('"'))
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_runs = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        return cls(
            np.isin(text_bytes[odd_runs - 1], [ord(separator), ord("\n")]),
            np.searchsorted(odd_runs, line_ends),
        )

    def states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return the in-quotes state before each line and after the last one."""
        return scan_quote_states(
            self.start_field, np.zeros_like(self.start_field), starts_in_quotes
        )[np.append(0, self.before)]
