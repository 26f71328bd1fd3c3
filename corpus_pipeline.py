"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from rallynest.llm.decontamination import drop_contaminated
from rallynest.llm.near_duplicates import drop_near_duplicates
from rallynest.llm.packing import pack
from rallynest.llm.queries import document_site
from rallynest.llm.sanitisation import sanitise
from rallynest.llm.schemas import BENCHMARK, DOCUMENTS, LABELS
from rallynest.llm.site_quality import drop_low_quality
from rallynest.llm.text_quality import fit_quality
from rallynest.llm.tokens import tokenise_into_pieces
from rallynest.sources.scratch import frees_scratch, materialize, release
from rallynest.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null and empty texts."""
    return drop_low_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, LABELS)), **document_site()
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping one row per cluster (the smallest id)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` and update ``n_chars``. Rows without PII, including null texts, are unchanged.

    `keep_one_of_each` has already removed near-duplicates, so each distinct text counts as independent evidence.
    """
    sanitised = sanitise(
        docs.select(struct("*").alias("row"), "text"), deduplicated=True
    )
    masked = col("row").withField("text", col("sanitised_text"))
    if "n_chars" in docs.columns:
        masked = masked.withField(
            "n_chars", length("sanitised_text").cast(docs.schema["n_chars"].dataType)
        )
    return sanitised.select(
        when(size("spans") > 0, masked).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its ``ids``, checksum, sequence and offset.

    A null or empty text yields only the end token. Use `rallynest.llm.packing.assemble_sequences` to concatenate
    the chunks into padded sequences.
    """
    chunks = tokenise_into_pieces(docs)
    return pack(
        chunks.select(
            "doc_id",
            "start",
            "length",
            crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            "ids",
        )
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written to shared storage as Parquet and deleted once the next output has been written.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_outputs = []
    for _, stage in STAGES:
        docs = _materialize_stage(stage, spark, docs, sf_dir)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


@frees_scratch
def _materialize_stage(
    stage: Stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir))
