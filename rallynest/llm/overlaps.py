"""Exact weighted Jaccard similarity of text shingles, computed within a single task.

Each occurrence of a shingle in a text gets a distinct token based on its occurrence number. The weighted Jaccard
similarity of two multisets then equals the unweighted Jaccard similarity of their token sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from rallynest.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_bounded_slices,
    sizes_to_offsets,
    expand_indices,
    to_list_array,
)
from rallynest.llm.words import Words

EDGES_SCHEMA = "src bigint, dst bigint"


def token_sets(texts: pa.Array, shingle_words: int) -> dict:
    """Return the ``tokens`` of each text, one per shingle occurrence."""
    bags = Words(texts).shingles(shingle_words)
    shingle_indices, occurrences = expand_indices(bags.counts)
    tokens = (
        bags.tokens[shingle_indices] + occurrences.astype(np.uint64) * GOLDEN_RATIO_64
    )
    return {
        "tokens": to_list_array(
            tokens.view(np.int64), sizes_to_offsets(bags.counts)[bags.bounds]
        )
    }


def similar_pairs(
    batches: Iterable[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Keep the ``src, dst`` pairs whose ``src_text`` and ``dst_text`` have a similarity of at least ``threshold``."""

    def is_similar(left: pa.ListScalar, right: pa.ListScalar) -> bool:
        merged = np.sort(
            np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
        )
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap / (len(merged) - overlap) >= threshold

    for batch in batches:
        for rows in iter_bounded_slices(batch["src_text"]):
            token_arrays = (
                token_sets(batch[col][rows], shingle_words)["tokens"]
                for col in ("src_text", "dst_text")
            )
            yield batch[rows].select(["src", "dst"]).filter(
                list(map(is_similar, *token_arrays))
            )


def link_similar_texts(
    block: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Compare each ``text`` flagged ``is_probe`` with the block's targets and return edges between matching components.

    Only edges that merge separate components are returned, so there are fewer edges than components.
    """
    token_lists = token_sets(block["text"].combine_chunks(), shingle_words)["tokens"]
    tokens = token_lists.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    sizes = token_lists.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    is_probe = block["is_probe"].to_numpy()
    targets = np.flatnonzero(~is_probe)
    target_token_ids = token_ids[np.repeat(~is_probe, sizes)].astype(np.intp)
    target_starts = sizes_to_offsets(sizes[targets])[:-1]

    components = block["component"].to_numpy().copy()
    edges = []
    in_probe = np.zeros(len(tokens.dictionary), np.int32)
    for probe in np.flatnonzero(is_probe):
        if (components[targets] == components[probe]).all():
            continue
        probe_token_ids = token_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_token_ids] = 1
        overlaps = np.add.reduceat(in_probe[target_token_ids], target_starts)
        in_probe[probe_token_ids] = 0
        matches = targets[
            overlaps / (sizes[targets] + sizes[probe] - overlaps) >= threshold
        ]
        components_to_merge = np.setdiff1d(components[matches], components[probe])
        edges += [(components[probe], dst) for dst in components_to_merge]
        components[np.isin(components, components_to_merge)] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])
