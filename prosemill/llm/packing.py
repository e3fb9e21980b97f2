"""Bin-pack pieces into fixed-size training sequences, using large-item matching and best fit.

At most two pieces longer than a third of the capacity fit in a sequence, so placing them is a
matching problem: the largest is paired with the largest partner that fits. The smaller pieces are
then placed by best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is packed as one problem from its
length histogram, and the size of the plan depends only on the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from prosemill.llm.expressions import literal_array, int_div
from prosemill.llm.frames import count_rows_per_cell, assign_to_runs, store
from prosemill.operators.execution import get_target_parallelism

_CELLS_PER_TASK = 8


class PackingRun(NamedTuple):
    """A run of equal-length ``pieces`` placed in consecutive sequences from ``first_sequence``.

    Each sequence holds ``per_sequence`` of them, starting at ``offset``.
    """

    length: int
    first_sequence: int
    offset: int
    per_sequence: int
    pieces: int


class _PackingPlanner:
    """Places equal-length pieces in bulk into ranges of sequences with the same free space."""

    def __init__(self, histogram: Sequence[int]):
        self.runs: list[PackingRun] = []
        self._waiting = list(histogram)
        self._capacity = len(histogram) - 1
        self._opened = 0
        self._gaps: list[tuple[int, int, int]] = []

    def _open(self, num_sequences: int) -> int:
        self._opened += num_sequences
        return self._opened - num_sequences

    def _put(
        self,
        length: int,
        per_sequence: int,
        gap: int,
        first_sequence: int,
        num_sequences: int,
    ) -> int:
        """Add ``per_sequence`` pieces to every sequence in a range, and return the remaining gap."""
        self.runs.append(
            PackingRun(
                length,
                first_sequence,
                self._capacity - gap,
                per_sequence,
                per_sequence * num_sequences,
            )
        )
        self._waiting[length] -= per_sequence * num_sequences
        return gap - per_sequence * length

    def _pairs(self, length: int, partner_length: int) -> int:
        count = self._waiting[length]
        partner_count = self._waiting[partner_length]
        return count // 2 if partner_length == length else min(count, partner_count)

    def match_large(self, length: int) -> None:
        """Place each large piece of this length in a new sequence with the largest partner that fits."""
        candidate_lengths = range(
            min(length, self._capacity - length), self._capacity // 3, -1
        )
        while self._waiting[length]:
            partner_length = next(
                (other for other in candidate_lengths if self._pairs(length, other)),
                None,
            )
            num_sequences = (
                self._pairs(length, partner_length)
                if partner_length
                else self._waiting[length]
            )
            first_sequence = self._open(num_sequences)
            gap = self._put(length, 1, self._capacity, first_sequence, num_sequences)
            if partner_length:
                gap = self._put(partner_length, 1, gap, first_sequence, num_sequences)
            insort(self._gaps, (gap, first_sequence, num_sequences))

    def fit_small(self, length: int) -> None:
        """Place each piece of this length in the smallest gap that fits, or else in a new sequence."""
        while remaining := self._waiting[length]:
            best_fit_index = bisect_left(self._gaps, (length,))
            if best_fit_index == len(self._gaps):
                num_needed = -(-remaining // (self._capacity // length))
                self._gaps.append((self._capacity, self._open(num_needed), num_needed))
            gap, first_sequence, num_sequences = self._gaps.pop(best_fit_index)
            # Adding a piece shrinks the gap, so it remains the best fit for as long as pieces fit.
            per_sequence = min(gap // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            insort(
                self._gaps,
                (
                    self._put(length, per_sequence, gap, first_sequence, num_used),
                    first_sequence,
                    num_used,
                ),
            )
            if num_used < num_sequences:
                insort(
                    self._gaps,
                    (gap, first_sequence + num_used, num_sequences - num_used),
                )


def plan_runs(histogram: Sequence[int]) -> list[PackingRun]:
    """Pack ``histogram[n]`` pieces of each length ``n``; the last index is the capacity."""
    planner = _PackingPlanner(histogram)
    capacity = len(histogram) - 1
    for length in range(capacity, capacity // 3, -1):
        planner.match_large(length)
    for length in range(capacity // 3, 0, -1):
        planner.fit_small(length)
    return sorted(planner.runs)


def pack(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    The input needs ``doc_id``, ``piece`` and ``length``, as produced by :func:`.tokenizing.tokenize`.
    It is computed once and shuffled once. A length that is null, or not between 1 and ``capacity``,
    raises ``ValueError``. Pieces of equal length are ordered by a seeded hash. Duplicate rows and
    rows with a null id each get their own position, and empty input gives empty output. Other
    columns are preserved, unless their names collide with the added ones.
    """
    pieces = store(pieces, "pieces")
    length = col("length")
    length_or_zero = when(length.between(1, capacity), length).otherwise(0).cast("int")
    histogram = count_rows_per_cell(pieces, length_or_zero, capacity + 1)
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    runs = plan_runs(histogram)

    # Split frequent lengths, such as that of full pieces, into several hash ranges to avoid skew.
    cell_limit = (
        sum(histogram)
        // (_CELLS_PER_TASK * get_target_parallelism(pieces.sparkSession))
        + 1
    )
    cells_per_length = [-(-count // cell_limit) for count in histogram]
    piece_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "piece"), 32)
    first_cell = literal_array(accumulate(cells_per_length, initial=0))[length_or_zero]
    cell = (
        first_cell
        + shiftright(piece_hash * literal_array(cells_per_length)[length_or_zero], 32)
    ).cast("int")

    def build_position_columns(run: Column, index: Column) -> dict[str, Column]:
        per_sequence = literal_array(r.per_sequence for r in runs)[run]
        return {
            "sequence_id": literal_array(r.first_sequence for r in runs)[run]
            + int_div(index, per_sequence),
            "offset": literal_array(r.offset for r in runs)[run]
            + index % per_sequence * length,
        }

    cell_sizes = count_rows_per_cell(pieces, cell, sum(cells_per_length))
    return assign_to_runs(
        pieces,
        cell,
        cell_sizes,
        piece_hash,
        (r.pieces for r in runs),
        build_position_columns,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids``, ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
