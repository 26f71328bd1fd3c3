"""Feature imputation, encoding and scaling, fitted on training data and applicable to any listings.

The feature vector starts with the imputed numeric features, followed by one-hot slots for neighbourhood and room type
in descending frequency order. Each slot is scaled by its standard deviation but not centred, to preserve sparsity.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from rallynest.listings.cleaning import CATEGORY_COLUMNS
from rallynest.operators.joins import skew_aware_join
from rallynest.operators.ranking import add_row_numbers
from rallynest.session import create_literal_df, run_concurrently
from rallynest.sources.files import Folder, escape_glob

NUMERIC_FEATURES = (
    "number_of_reviews",
    "reviews_per_month",
    "availability_365",
    "minimum_nights",
    "calculated_host_listings_count",
    "latitude",
    "longitude",
)

SUMMARY_FILE = "summary.json"
# Short vectors are faster to build and read in dense format.
MOST_DENSE_SLOTS = 256


@dataclass(frozen=True)
class NumericSlot:
    """A numeric feature's fill value, and its mean and sample standard deviation after imputation."""

    feature: str
    fill: float | None
    mean: float | None
    stddev: float | None

    @property
    def scale(self) -> float:
        """The feature's scaling factor, or 0 if it has no variance."""
        return 1 / self.stddev if self.stddev and math.isfinite(self.stddev) else 0.0


def fit_numeric_slots(train_df: DataFrame) -> list[NumericSlot]:
    """Fit all numeric slots in one pass. The fill value is the mean, truncated toward zero for integer features."""
    summaries = (
        f"(count({x}), avg({x}), var_pop({x}), min({x}), max({x}))"
        for x in NUMERIC_FEATURES
    )
    row_count, *summaries = train_df.selectExpr("count(*)", *summaries).first()
    slots = []
    for feature, (non_null_count, mean, variance, min_value, max_value) in zip(
        NUMERIC_FEATURES, summaries
    ):
        if not non_null_count:
            slots.append(NumericSlot(feature, None, None, None))
            continue
        # Clamp the mean so that rounding error cannot add variance to a constant feature during imputation.
        mean = min(max(mean, min_value), max_value)
        fill_value = math.trunc(mean) if isinstance(min_value, int) else mean
        mean_shift = (fill_value - mean) * (row_count - non_null_count) / row_count
        sum_of_squares = non_null_count * (variance + mean_shift * (fill_value - mean))
        slots.append(
            NumericSlot(
                feature,
                fill_value,
                mean + mean_shift,
                math.sqrt(sum_of_squares / (row_count - 1)) if row_count > 1 else None,
            )
        )
    return slots


def impute_missing_values(
    listings: DataFrame, numbers: Sequence[NumericSlot]
) -> DataFrame:
    """Impute null numeric features in parsed listings. Features that were all null in training are not imputed."""
    return listings.withColumns(
        {slot.feature: coalesce(slot.feature, lit(slot.fill)) for slot in numbers}
    )


@dataclass(frozen=True)
class LabelCodes:
    """Label encoding for each categorical feature, indexed from 0 by descending frequency, then by code point.

    The mapping is stored in a lookup ``table`` of ``feature, label, code, slot, listings`` and applied with joins, so
    it supports any cardinality. ``sizes`` holds each feature's cardinality, and ``rows`` is the training row count.
    """

    table: DataFrame
    sizes: dict[str, int]
    rows: int

    @classmethod
    def learn(cls, train_df: DataFrame) -> LabelCodes:
        """Fit the encoding from the label frequencies in clean listings."""
        labels_df = train_df.select(
            posexplode(array(*CATEGORY_COLUMNS)).alias("block", "label")
        )
        counts_df = labels_df.groupBy("block", "label").agg(
            count("*").alias("listings")
        )
        ranked_df = add_row_numbers(counts_df, ["block", desc("listings"), "label"])
        size_exprs = (
            f"count_if(block = {block})" for block in range(len(CATEGORY_COLUMNS))
        )
        row_count, *sizes = ranked_df.selectExpr(
            "sum(listings) FILTER (WHERE block = 0)", *size_exprs
        ).first()
        lookup_df = ranked_df.select(
            get(lit(list(CATEGORY_COLUMNS)), "block").alias("feature"),
            "label",
            (col("place") - get(lit(list(accumulate(sizes, initial=1))), "block"))
            .cast("int")
            .alias("code"),
            (col("place") + len(NUMERIC_FEATURES) - 1).cast("int").alias("slot"),
            "listings",
        )
        return cls(lookup_df, dict(zip(CATEGORY_COLUMNS, sizes)), row_count or 0)

    def index(self, listings: DataFrame) -> DataFrame:
        """Add each categorical feature's code as ``NAME_idx``. Null or unseen labels get the highest code plus one."""
        default_codes = {f"{feature}_idx": size for feature, size in self.sizes.items()}
        return self.attach(listings, col("code"), "idx").fillna(default_codes)

    def one_hot(self, listings: DataFrame) -> DataFrame:
        """One-hot encode each categorical feature as an array ``NAME_vec``. Null or unseen labels are all zeros."""
        one_hot_cols = {
            f"{name}_vec": _one_hot_array(col(f"{name}_idx"), lit(1.0), size)
            for name, size in self.sizes.items()
        }
        return self.index(listings).withColumns(one_hot_cols)

    def attach(self, listings: DataFrame, value: Column, suffix: str) -> DataFrame:
        """Join each categorical feature to `table` and add ``value``, an expression over it, as ``NAME_suffix``."""
        encoded_df = listings
        for feature in CATEGORY_COLUMNS:
            lookup_df = self.table.filter(col("feature") == feature)
            lookup_df = lookup_df.select(
                col("label").alias(feature), value.alias(f"{feature}_{suffix}")
            )
            encoded_df = skew_aware_join(
                encoded_df, lookup_df, [feature], "left", like=listings
            )
        return encoded_df

    def mean(self) -> Column:
        """Return the mean of a label's one-hot slot as an expression over `table`."""
        return try_divide("listings", lit(self.rows))

    def stddev(self) -> Column:
        """Return the sample standard deviation of a label's one-hot slot as an expression over `table`."""
        return sqrt(
            try_divide(self.mean() * (self.rows - col("listings")), lit(self.rows - 1))
        )


@dataclass(frozen=True)
class FeatureSpace:
    """The fitted preprocessing state used to build the model's feature vectors."""

    numbers: Sequence[NumericSlot]
    labels: LabelCodes

    @classmethod
    def learn(cls, train_df: DataFrame) -> FeatureSpace:
        """Fit fill values, label codes and scaling factors on clean listings."""
        tasks = [
            lambda: fit_numeric_slots(train_df),
            lambda: LabelCodes.learn(train_df),
        ]
        return cls(*run_concurrently(train_df.sparkSession, tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpace:
        """Load a feature space written by `save`."""
        summary = json.loads(Folder(spark, path).read_file(SUMMARY_FILE))
        label_codes = LabelCodes(
            spark.read.parquet(f"{escape_glob(path)}/labels"),
            summary["sizes"],
            summary["rows"],
        )
        return cls([NumericSlot(**slot) for slot in summary["numbers"]], label_codes)

    @property
    def size(self) -> int:
        """The number of slots in the feature vector."""
        return len(self.numbers) + sum(self.labels.sizes.values())

    def save(self, path: str) -> None:
        """Write the label lookup table as Parquet and the remaining metadata as JSON to a new directory."""
        self.labels.table.write.parquet(f"{path}/labels")
        summary = {
            "numbers": list(map(asdict, self.numbers)),
            "sizes": self.labels.sizes,
            "rows": self.labels.rows,
        }
        Folder(self.labels.table.sparkSession, path).create_file(
            SUMMARY_FILE, json.dumps(summary)
        )

    def describe(self) -> DataFrame:
        """Return ``slot, feature, label, mean, stddev`` for every slot."""
        label_stats_df = self.labels.table.select(
            "slot", "feature", "label", self.labels.mean(), self.labels.stddev()
        )
        numeric_rows = [
            (slot, stats.feature, None, stats.mean, stats.stddev)
            for slot, stats in enumerate(self.numbers)
        ]
        schema = "slot int, feature string, label string, mean double, stddev double"
        return create_literal_df(
            label_stats_df.sparkSession, numeric_rows, schema
        ).union(label_stats_df)

    def scaled_entries(self, listings: DataFrame) -> DataFrame:
        """Return the non-zero feature vector entries of parsed listings as ``listing_id, slot, value``."""
        return (
            self.with_labels(listings)
            .select("listing_id", inline(self.entries()))
            .filter("value <> 0")
        )

    def vectors(self, listings: DataFrame) -> DataFrame:
        """Add the `scaled_entries` of parsed listings as an MLlib vector column ``features``, sparse if wide."""
        vector = (
            self.dense_vector()
            if self.size <= MOST_DENSE_SLOTS
            else self.sparse_vector()
        )
        return self.with_labels(listings).select(
            *listings.columns, vector.alias("features")
        )

    def with_labels(self, listings: DataFrame) -> DataFrame:
        """Add each categorical feature's ``slot, value`` struct as ``NAME_entry``. Null or unseen labels yield null."""
        entry = _entry(col("slot"), try_divide(lit(1.0), self.labels.stddev()))
        return self.labels.attach(listings, entry, "entry")

    def entries(self) -> Column:
        """Return an array of one ``slot, value`` per feature, in slot order, as an expression over `with_labels`."""
        scaled_values = (
            coalesce(stats.feature, lit(stats.fill)) * stats.scale
            for stats in self.numbers
        )
        numeric_entries = (
            _entry(lit(slot), value) for slot, value in enumerate(scaled_values)
        )
        return array(
            *numeric_entries, *(f"{feature}_entry" for feature in CATEGORY_COLUMNS)
        )

    def cells(self) -> list[Column]:
        """Flatten `entries` into columns: all feature values (0 if null), then the categorical slots (-1 if null)."""
        entry_array = self.entries()
        entries = {
            name: entry_array[i]
            for i, name in enumerate((*NUMERIC_FEATURES, *CATEGORY_COLUMNS))
        }
        value_cols = (
            coalesce(entry["value"], lit(0.0)).alias(name)
            for name, entry in entries.items()
        )
        return [
            *value_cols,
            *(
                coalesce(entries[name]["slot"], lit(-1)).alias(f"{name}_slot")
                for name in CATEGORY_COLUMNS
            ),
        ]

    def dense_vector(self) -> Column:
        """Assemble `entries` into a dense MLlib vector."""
        feature_cols = self.cells()
        offset = len(self.numbers)
        arrays = [array(*feature_cols[:offset])]
        for name, value in zip(CATEGORY_COLUMNS, feature_cols[offset:]):
            arrays.append(
                _one_hot_array(
                    col(f"{name}_entry.slot") - offset, value, self.labels.sizes[name]
                )
            )
            offset += self.labels.sizes[name]
        return array_to_vector(concat(*arrays))

    def sparse_vector(self) -> Column:
        """Assemble the non-zero `entries` into a sparse MLlib vector."""
        non_zero = F.filter(self.entries(), lambda entry: entry["value"] != 0)
        fields = {
            "type": lit(0),
            "size": lit(self.size),
            "indices": non_zero["slot"],
            "values": non_zero["value"],
        }
        vector_struct = struct(
            *(field.alias(name) for name, field in fields.items())
        ).alias("features")
        # Spark SQL cannot cast to VectorUDT, but from_json can build one without a round trip through Python.
        return from_json(
            to_json(struct(vector_struct)), StructType().add("features", VectorUDT())
        )["features"]


def _entry(slot: Column, value: Column) -> Column:
    return struct(slot.alias("slot"), value.alias("value"))


def _one_hot_array(code: Column, value: Column, size: int) -> Column:
    """Build an array of ``size`` zeros with ``value`` at index ``code``, or all zeros if it is null or too large."""
    zero = lit(0.0)
    encoded = concat(
        array_repeat(zero, code), array(value), array_repeat(zero, size - 1 - code)
    )
    return when(code < size, encoded).otherwise(array_repeat(zero, size))
