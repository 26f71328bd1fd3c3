"""Input table schemas for the corpus jobs."""

from __future__ import annotations

from rallynest.sources.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    required=("doc_id", "text"),
)

LABELS = TableSpec(
    "labels",
    {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    required=("doc_id",),
)

BENCHMARK = TableSpec(
    "benchmark", {"item_id": "string", "text": "string"}, required=("item_id", "text")
)

CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    required=("conv_id", "turn", "role", "text"),
)
