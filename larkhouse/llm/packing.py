"""Packing document pieces into fixed-length training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan is built from the length histogram, whose size depends on the sequence length
rather than the corpus size. Pieces are then joined to their slots in the plan by rank.
"""

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkhouse.functions.sql import quote
from larkhouse.llm.tokens import ID_BYTES
from larkhouse.llm.working_names import restore_column_names, prefix_reserved_columns
from larkhouse.operators.ranking import number_rows
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.scratch import materialize

_PLACEMENT_SCHEMA = "length bigint, _from bigint, _to bigint, _repeats bigint, _sequence bigint, _offset bigint"


class Pattern(NamedTuple):
    """A sequence layout, stored as (length, repeats) ``runs``, and the number of sequences that use it."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        """Return the pattern formed by appending a piece of ``length`` to ``num_sequences`` of these sequences."""
        *earlier_runs, (last_length, repeats) = self.runs
        runs = (
            (*earlier_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.used + length, runs, num_sequences)


def plan_patterns(histogram: Mapping[int, int], max_tokens: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest sequence, starting new sequences when they do not fit.

    Identical sequences are updated as a batch, so each length adds at most two patterns regardless of its count.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_tokens:
            shortest = heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.sequences:
                heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            remaining -= num_assigned
        max_repeats = max_tokens // length
        for repeats, num_sequences in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and num_sequences:
                heappush(
                    patterns,
                    Pattern(length * repeats, ((length, repeats),), num_sequences),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``max_tokens``; other lengths raise ``ValueError``. Extra
    columns are preserved. Pieces of equal length are assigned in order of id (nulls first) and start. Duplicates each
    get their own slot. Empty input returns no rows, and existing columns with the output names are overwritten.
    """
    pieces = prefix_reserved_columns(pieces.drop("sequence_id", "offset"))
    materialized = materialize(
        pieces.withColumn("_serial", F.monotonically_increasing_id())
    )
    valid_length = F.expr(f"IF(length BETWEEN 1 AND {max_tokens}, length, NULL)")
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
        )
    # The broadcast size is bounded: at most 2 * max_tokens patterns, each with fewer than sqrt(2 * max_tokens) runs.
    placements = F.broadcast(
        create_local_df(
            pieces.sparkSession,
            _places(plan_patterns(histogram, max_tokens)),
            _PLACEMENT_SCHEMA,
        )
    )
    ranked = number_rows(
        materialized, [F.desc("length"), "doc_id", "start", "_serial"], "_rank"
    )
    assigned = ranked.join(placements, "length").filter(
        "_rank >= _from AND _rank < _to"
    )
    sequence_id = "_sequence + (_rank - _from) DIV _repeats AS sequence_id"
    offset = "_offset + (_rank - _from) % _repeats * length AS offset"
    return restore_column_names(
        assigned.selectExpr(*map(quote, pieces.columns), sequence_id, offset)
    )


def build_sequences(
    packed: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence, padded to ``max_tokens``.

    ``doc_ids`` and ``lengths`` list the pieces in order, so a trainer can mask attention between documents.
    """
    pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    concatenated = "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    padded = f"rpad({concatenated}, {max_tokens * ID_BYTES}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids"
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", padded, "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def _places(patterns: Sequence[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield a placement row with the rank range for each run of each pattern. Pieces are ranked longest first."""
    runs = []
    for pattern, first_sequence_id in zip(
        patterns, accumulate((p.sequences for p in patterns), initial=0), strict=False
    ):
        offset = 0
        for length, repeats in pattern.runs:
            runs.append(
                (
                    length,
                    first_sequence_id,
                    offset,
                    repeats,
                    repeats * pattern.sequences,
                )
            )
            offset += length * repeats
    rank = 1
    for length, first_sequence_id, offset, repeats, count in sorted(runs, reverse=True):
        yield length, rank, rank + count, repeats, first_sequence_id, offset
        rank += count
