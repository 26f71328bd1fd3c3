"""Packing pieces of tokenised documents into training sequences with little padding.

Only the length histogram is collected to the driver. The resulting plan allocates a list of slots for each length,
and the n-th piece of that length is assigned to the n-th slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rallynest.llm.packing_plan import PackingPattern, plan_sequences
from rallynest.llm.tokens import ID_TYPE
from rallynest.session import create_literal_df
from rallynest.sources.scratch import materialize

SLOTS_SCHEMA = "length long, first_rank long, slots long, per_sequence long, first_sequence long, first_offset long"


def pack(pieces: DataFrame, window: int = 2048, depth: int = 3) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    Every row of ``pieces`` must have a non-null ``length`` from 1 to ``window``, or ValueError is raised. Input columns
    are preserved unless an output column has the same name. Duplicate rows are separate pieces, and empty input gives
    empty output. ``depth`` is the maximum number of pieces per combination in the least-squares step.

    Pieces are ranked within their input partition and length, so no group exceeds a partition even if all lengths are
    equal. Slot assignment among pieces of the same length therefore depends on input partitioning and row order.
    """
    nested = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), col("length").cast("bigint")
    )
    indexed = materialize(
        nested.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    counts = materialize(indexed.groupBy("length", "part").count())
    histogram = np.zeros(window + 1, np.int64)
    length_bin = when(col("length").between(1, window), col("length")).otherwise(0)
    for length, count in counts.groupBy(length_bin).agg(F.sum("count")).collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}")
    slots = create_literal_df(
        pieces.sparkSession, _iter_slots(plan_sequences(histogram, depth)), SLOTS_SCHEMA
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = counts.select(
        "length", "part", (running_count - col("count")).alias("before")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "part").orderBy("serial")
    )
    ranked = indexed.join(rank_offsets, ["length", "part"]).withColumn(
        "rank", col("before") + local_rank - 1
    )
    slot_index = col("rank") - col("first_rank")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (slot_index >= 0) & (slot_index < col("slots"))
    )
    return assigned.select(
        "piece.*",
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces from `tokenise_into_pieces` into one row per sequence, ready for a data loader.

    Returns ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of its pieces, and the token ``ids``. The
    ids are padded to ``window`` unless ``n_tokens`` is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    num_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, num_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row matching `SLOTS_SCHEMA` for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pieces, repeats in plan:
        offset = 0
        for length, count in pieces.items():
            yield length, next_rank[length], count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
