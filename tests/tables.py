"""Helpers for writing test input files."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rallynest.sources import schemas

ALL_TABLES = [
    spec for spec in vars(schemas).values() if isinstance(spec, schemas.TableSpec)
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(
    path: Path, spec: schemas.TableSpec, rows: Sequence[dict | tuple]
) -> None:
    """Write one Parquet file with the declared schema. Columns missing from a row are written as null."""
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in spec.types.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(spec.types, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
