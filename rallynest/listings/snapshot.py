"""The stored snapshot of raw listings, kept up to date with upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rallynest.sources.store import StoredTable


def upsert_listings(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert full rows by ``id``, setting ``change_kind`` to 'updated' or 'inserted'.

    The upsert is idempotent: reapplying an update leaves both the row and its ``change_kind`` unchanged. Columns
    missing from either side are filled with nulls.
    """
    schema_df = (
        target_df.drop("change_kind")
        .unionByName(updates_df, allowMissingColumns=True)
        .limit(0)
    )
    listing = struct(*schema_df.columns)
    old_df = schema_df.unionByName(target_df, allowMissingColumns=True).select(
        "id", listing.alias("old"), "change_kind"
    )
    new_df = schema_df.unionByName(updates_df, allowMissingColumns=True).select(
        "id", listing.alias("new")
    )
    already_applied = (col("change_kind") != "kept") & (col("new") == col("old"))
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull() | already_applied, col("change_kind"))
        .otherwise("updated")
    )
    merged_df = old_df.join(new_df, "id", "full").select(
        coalesce("new", "old").alias("listing"), change_kind.alias("kind")
    )
    return merged_df.select("listing.*", col("kind").alias("change_kind"))


class Snapshot:
    """A listings table with one row per id. Merges are atomic: an interrupted merge leaves the table unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def create(self, listings_df: DataFrame) -> None:
        """Write the initial snapshot with ``change_kind`` set to 'kept'. Does nothing if it already exists."""
        if not self.table.exists():
            self.table.replace(listings_df.withColumn("change_kind", lit("kept")))

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Upsert new and changed listings, and return the stored snapshot."""
        return self.table.replace(upsert_listings(self.table.read(), updates_df))
