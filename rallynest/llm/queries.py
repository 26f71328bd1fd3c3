"""Corpus report queries, each applying one operator to the full tables in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from rallynest.llm import quality_rules
from rallynest.llm.decontamination import find_contamination
from rallynest.llm.identifiers import IDENTIFIER_KINDS
from rallynest.llm.languages import fit_languages, identify_languages
from rallynest.llm.near_duplicates import duplicate_classes
from rallynest.llm.packing import pack
from rallynest.llm.repeats import remove_repeats
from rallynest.llm.sanitisation import sanitise
from rallynest.llm.schemas import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from rallynest.llm.site_quality import judge_quality
from rallynest.llm.text_quality import fit_quality
from rallynest.llm.threads import link_replies
from rallynest.llm.tokens import tokenise_into_pieces
from rallynest.llm.toxicity import fit_severity, grade_severity
from rallynest.sources.scratch import materialize
from rallynest.sources.tables import Inputs, read_table

LANGUAGE_FOLDS = 5


def toxicity_grades(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Grade each document on the ``toxic`` label scale, and flag it as ``toxic`` if its median grade is above 0."""
    docs = read_table(spark, inputs, DOCUMENTS)
    graded = grade_severity(
        docs, fit_severity(docs, read_table(spark, inputs, LABELS), "toxic")
    )
    severity = F.round("expected_severity", 6).alias("expected_severity")
    return graded.select("doc_id", severity, "grade", (col("grade") > 0).alias("toxic"))


def benchmark_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, with a hash of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, inputs, DOCUMENTS), read_table(spark, inputs, BENCHMARK)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte windows, with a hash of the remaining bytes."""
    return remove_repeats(
        read_table(spark, inputs, DOCUMENTS).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        _size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_layout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = tokenise_into_pieces(read_table(spark, inputs, DOCUMENTS))
    return pack(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def personal_data(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each document's PII identifiers by kind, with a hash of their spans, and list all spans to be masked."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return sanitise(
        read_table(spark, inputs, DOCUMENTS).select("doc_id", "text")
    ).select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in IDENTIFIER_KINDS),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language, training on four of five folds and flagging the fifth as ``held_out``.

    Rows with a null id belong to no fold: they get a prediction, are excluded from training, and ``held_out`` is null.
    """
    docs = read_table(spark, inputs, DOCUMENTS)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS == 0
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_site() -> dict[str, Column]:
    """Return the site columns for documents. They have no URL, so source is used as the host and language as the path."""
    return {"host": col("source"), "path": col("lang")}


def document_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document from its text and the other documents in its `document_site`, and add a ``keep`` flag."""
    docs = read_table(spark, inputs, DOCUMENTS)
    scored = judge_quality(
        docs, fit_quality(docs, read_table(spark, inputs, LABELS)), **document_site()
    )
    return scored.select(
        "doc_id", "quality_score", "keep", "text_score", "host_quality", "path_quality"
    )


def reply_threads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each message with quotes stripped, along with its parent turn and its position in thread order."""
    return link_replies(read_table(spark, inputs, CONVERSATIONS))


def near_duplicate_classes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's near-duplicate cluster id and size, at a similarity of 0.8 over five-word shingles."""
    return duplicate_classes(read_table(spark, inputs, DOCUMENTS))


def rule_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each document's quality metrics and ``kept`` flag, using rules calibrated per language."""
    docs = read_table(spark, inputs, DOCUMENTS).select("doc_id", "lang", "text")
    metrics = materialize(quality_rules.with_quality_metrics(docs).drop("text"))
    cutoffs = quality_rules.calibrate(metrics, read_table(spark, inputs, LABELS))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_rules(metrics, cutoffs).select(
        "doc_id", *metric_cols, "base_failed", "kept"
    )


def _size(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")
