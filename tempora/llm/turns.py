"""Conversations gathered in order from rows of turns, however long one of them is.

Rows are dealt to tasks by ranges of conversation and turn, so a conversation
that fills many tasks' worth of rows is shared between them.  Each task hands
on its conversations in blocks; nearly all conversations are one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A conversation is cut into blocks once this many of its rows, or bytes of them, are held.
BLOCK_ROWS = 20_000
BLOCK_BYTES = 16_000_000


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``rows`` (conv_id, turn, role, text, ...) dealt out and sorted by conversation, turn, role and text; nulls first."""
    return rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")


def conversation_blocks(batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """One task's ordered turns as blocks: (conv_id, part, block, whole, turns).

    ``turns`` lists the rows' other columns.  A conversation's blocks are in
    order by ``part`` and ``block``; ``whole`` marks one that is certainly its
    conversation's only block.  A task can't see what its neighbours hold, so
    its first and last conversations are never marked.
    """
    part = TaskContext.get().partitionId()
    held: pa.Table | None = None
    block, opened = 0, False  # opened: an earlier block of this task holds rows of the first conversation held

    def emit(table: pa.Table, ends: list[int], whole: list[bool]) -> pa.RecordBatch:
        nonlocal block
        batch = table.slice(0, ends[-1]).combine_chunks().to_batches()[0]
        others = [n for n in batch.schema.names if n != "conv_id"]
        listed = pa.StructArray.from_arrays([batch.column(n) for n in others], names=others)
        starts = pa.array([0, *ends[:-1]])
        numbers = range(block, block + len(ends))
        block += len(ends)
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(starts), pa.array([part] * len(ends), pa.int32()), pa.array(numbers, pa.int32()),
             pa.array(whole), pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), listed)],
            names=["conv_id", "part", "block", "whole", "turns"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        ends = pc.run_end_encode(held.column("conv_id").combine_chunks()).run_ends.to_pylist()
        if len(ends) > 1:
            yield emit(held, ends[:-1], [block > 0 and not opened, *[True] * (len(ends) - 2)])
            held, opened = held.slice(ends[-2]), False
        if held.num_rows >= rows or held.nbytes >= size:
            yield emit(held, [held.num_rows], [False])
            held, opened = held.slice(held.num_rows), True
    if held is not None and held.num_rows:
        yield emit(held, [held.num_rows], [False])
