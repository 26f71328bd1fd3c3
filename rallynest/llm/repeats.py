"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once in a corpus.

Comparing all pairs of shards would be quadratic, so the data is sharded by content. A window's anchor (minimizer) is
its half-length substring with the smallest hash. Identical windows have identical anchors, so the steps are:

1. Split texts into overlapping passages of windows that share an anchor, and materialize only their locations.
2. Drop passages whose anchor occurs only once, as they cannot contain a duplicate, and shard the rest by anchor.
3. Build a suffix array and a longest common prefix (LCP) array per shard, which makes identical windows adjacent.
4. Split a skewed anchor with too many passages for one shard across several, then merge their sorted windows using
   binary search.

Hashes only determine partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    size,
    struct,
    xxhash64,
)

from rallynest.llm import shards
from rallynest.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_parent_indices,
    to_list_array,
    merge_spans,
    offsets_to_row_indices,
    to_struct_array,
)
from rallynest.llm.documents import (
    annotate,
    attach,
    map_batches,
    text_bytes,
    text_key,
    unused_column_name,
)
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import frees_scratch, materialize, release

REMOVAL_SCHEMA = "n_bytes bigint, removed_spans array<struct<start: int, end: int>>, kept_bytes binary"


@frees_scratch
def remove_repeats(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove all bytes covered by a substring of ``window`` bytes that occurs at more than one position in the corpus.

    Adds ``n_bytes``, the maximal ``removed_spans`` as end-exclusive byte offsets, and ``kept_bytes``, which is binary
    because a span boundary can split a character. All occurrences are removed, including the first, even if the
    duplicate is in the same text or a duplicate row. Matches never cross text boundaries. Nothing is removed from
    null, empty or short texts. All rows and columns are preserved, except that output columns overwrite those with
    the same name.

    ``shard_bytes`` bounds per-task memory and does not affect the result.
    """
    if window < shards.MIN_WINDOW_BYTES:
        raise ValueError(
            f"window must be at least {shards.MIN_WINDOW_BYTES} bytes, not {window}"
        )
    texts = docs.select(text_key().alias("key"), text_bytes().alias("bytes"))
    locations = materialize(
        map_batches(
            texts,
            partial(shards.locate_passages, window=window),
            shards.LOCATIONS_SCHEMA,
        )
    )
    keys = materialize(locations.filter("start = 0").select("key"))
    candidates = _find_candidate_passages(
        locations.filter("sightings > 0"), shard_bytes
    )
    release(locations)
    spans = _find_repeated_spans(
        texts.dropDuplicates(["key"]).join(candidates, "key"), window, shard_bytes
    )

    spans_col = unused_column_name(docs)
    with_spans = attach(docs, text_key(), spans, spans_col, like=keys)
    return annotate(
        with_spans,
        _remove_spans,
        REMOVAL_SCHEMA,
        col(spans_col)["spans"],
        text=text_bytes(),
    ).drop(spans_col)


@frees_scratch
def _find_candidate_passages(locations: DataFrame, shard_bytes: int) -> DataFrame:
    """For each distinct text, return its number of ``copies`` and the ``passages`` whose anchor occurs more than once."""
    anchors = locations.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"),
        ceil(F.sum("length") / shard_bytes).alias("shards"),
    )
    candidates = skew_aware_join(
        locations,
        materialize(anchors.filter("sightings > 1").drop("sightings")),
        ["anchor"],
    )
    passages = collect_set(struct("start", "length", "anchor", "shards"))
    copies = call_function("div", count("*"), size(passages))
    return materialize(
        candidates.groupBy("key").agg(
            copies.alias("copies"), passages.alias("passages")
        )
    )


@frees_scratch
def _find_repeated_spans(
    suspects: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each text's repeated ``spans``, unordered and possibly overlapping."""
    salted_key = xxhash64("anchor", pmod(xxhash64("key", "start"), "shards"))
    passages = map_batches(
        suspects, shards.cut_passages, shards.PASSAGES_SCHEMA
    ).withColumn("group", salted_key)
    search = partial(shards.search_shards, window=window, shard_bytes=shard_bytes)
    shard_results = materialize(
        map_batches(
            _repartition_and_sort(passages, "group"),
            search,
            shards.SHARD_RESULTS_SCHEMA,
        )
    )

    intra_shard = shard_results.filter(col("key").isNotNull()).select(
        "key", "start", "end"
    )
    runs = shard_results.filter(col("cell").isNotNull()).select("cell", "run")
    cross_shard = map_batches(
        _repartition_and_sort(runs, "cell"),
        partial(shards.merge_shards, window=window),
        shards.SPANS_SCHEMA,
    )
    return materialize(
        intra_shard.union(cross_shard)
        .groupBy("key")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(key).sortWithinPartitions(key)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, offsets = flatten_bytes(texts)
    # Leave a one-byte gap after each text so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(
        *(
            field.to_numpy() + padded_offsets[list_parent_indices(spans)]
            for field in spans.flatten().flatten()
        )
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = offsets_to_row_indices(span_offsets)

    segment_lengths = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(data),
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return {
        "n_bytes": np.diff(offsets),
        "removed_spans": to_list_array(
            to_struct_array(
                start=starts - padded_offsets[rows], end=ends - padded_offsets[rows]
            ),
            span_offsets,
        ),
        "kept_bytes": to_binary_array(
            kept_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    }
