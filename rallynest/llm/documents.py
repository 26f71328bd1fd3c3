"""Shared helpers for operators on document DataFrames.

Operators that add columns return one row per input row, including duplicates and rows without an id. Input columns
are preserved unless a result column of the same name overwrites them. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallynest.llm.arrays import SLICE_BYTES, iter_bounded_slices
from rallynest.operators.joins import skew_aware_join

KEY_BYTES = 16
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Takes a slice of texts and the matching slice of any extra inputs, and returns an array or list per output column.
Kernel = Callable[..., Mapping[str, object]]


def whole_text(text: Column | str = "text") -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def text_key() -> Column:
    """Return a 128-bit digest of the text for use as a shuffle key, so document ids need not be unique."""
    return substring(unhex(sha2(text_bytes(), 256)), 1, KEY_BYTES)


def unused_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {name.lower() for name in docs.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_working{suffix}") not in existing_names
    )


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    tmp_col = unused_column_name(docs)
    df = docs.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def annotate(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    text: Column | None = None,
    most_bytes: int = SLICE_BYTES,
    most_rows: int = 4096,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to size-limited slices of whole texts, without a shuffle.

    ``text`` defaults to `whole_text`. Each task has its own copy of ``kernel``, so the kernel may be stateful.
    """
    _limit_arrow_batch_size(docs)
    udf_input = struct(whole_text() if text is None else text, *inputs)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_bounded_slices(batch.field(0), most_bytes, most_rows):
                results = kernel(*batch[rows].flatten())
                columns = [
                    pa.array(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its output.
    return with_fields(
        docs, arrow_udf(apply_kernel, output_schema).asNondeterministic()(udf_input)
    )


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suited to rows that contain full documents."""
    _limit_arrow_batch_size(df)
    return df.mapInArrow(func, schema)


def attach(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    **hints: DataFrame,
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key``, adding its row as the struct ``output_col`` (null fields if unmatched).

    Hot keys are split by `skew_aware_join`. Use ``hints`` to pass it ``like`` or ``counts`` DataFrames, which must
    have a ``key`` column.
    """
    keyed_df = docs.select(struct("*").alias("row"), join_key.alias("key"))
    joined_df = skew_aware_join(keyed_df, lookup_df, ["key"], "left", **hints)
    return joined_df.select(
        "row.*", struct(*lookup_df.drop("key").columns).alias(output_col)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for at most ``max_examples`` labelled documents, sampled by a hash of the id.

    Null ids and labels are skipped. Rows are deduplicated by id, taking the maximum label and the maximum text.
    """
    deduped_df = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    matched_df = deduped_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return examples_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batch size unless already configured. The JVM and Python each buffer several batches."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
