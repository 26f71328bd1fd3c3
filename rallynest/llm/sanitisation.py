"""Mask personal data (PII) and the terms that could be used to re-identify it.

The protected entities are the `identifiers` found in the corpus. Entity c has an information content of
IC(c) = -log2 p(c) bits, of which a term t discloses PMI(c; t) = log2 (p(c | t) / p(c)). A term that discloses too large
a share is treated as equivalent to the entity
itself (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    least,
    log2,
    try_divide,
    xxhash64,
)

from rallynest.llm.disclosure import (
    TERM_COUNTS_SCHEMA,
    SANITISED_SCHEMA,
    Sanitiser,
    count_terms,
    entity_sets,
    term_sets,
)
from rallynest.llm.documents import (
    annotate,
    attach,
    map_batches,
    text_key,
    unused_column_name,
    whole_text,
)
from rallynest.llm.near_duplicates import ROUNDING_FACTOR, duplicate_classes
from rallynest.operators.joins import skew_aware_join
from rallynest.sources.scratch import frees_scratch, materialize


@frees_scratch
def disclosures(
    docs: DataFrame,
    *,
    least_sources: int = 3,
    above: float = 0.0,
    deduplicated: bool = False,
) -> DataFrame:
    """Estimate the maximum ``share`` of any entity's information content that each hashed ``term`` discloses.

    Co-occurrence is counted per document over the whole corpus, regardless of distance. An entity-term pair must occur
    in at least ``least_sources`` sources, since one chance co-occurrence makes any rare word look disclosive. A source
    is a `duplicate_classes` cluster of the documents that contain an identifier. If ``docs`` are already
    ``deduplicated``, with no near duplicates left, each distinct text is its own source. Only terms whose share is
    positive and greater than ``above`` are returned.
    """
    counts = materialize(
        map_batches(
            docs.select(whole_text().alias("text")), count_terms, TERM_COUNTS_SCHEMA
        )
    )
    total_docs = counts.filter("term IS NULL").agg(F.sum("docs")).scalar()
    doc_freqs = (
        counts.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("docs").alias("with_term"))
    )

    texts = _texts_with_entities(docs)
    with_sources = (
        texts.withColumn("source", col("key"))
        if deduplicated
        else texts.join(_assign_sources(texts), "key")
    )
    prior = col("prior")
    term_doc_freq = col("with_term")
    mentions = _find_recurring_mentions(with_sources, least_sources).withColumn(
        "prior", col("with_entity") / total_docs
    )
    mentions = materialize(
        mentions.withColumn(
            "least_posterior", ROUNDING_FACTOR * F.pow(prior, 1.0 - above)
        )
    )
    candidate_texts = texts.select("key", "text").join(mentions, "key", "left_semi")
    text_terms = annotate(
        candidate_texts, partial(term_sets, everywhere=True), "terms array<bigint>"
    )
    occurrences = materialize(text_terms.drop("text")).select(
        "key", explode("terms").alias("term")
    )
    occurrences = skew_aware_join(
        occurrences, doc_freqs.filter(term_doc_freq >= least_sources), ["term"]
    )

    # Co-occurrences cannot exceed either document frequency, so this prunes only pairs that cannot reach the threshold.
    is_candidate = least("with_entity", term_doc_freq) / term_doc_freq > col(
        "least_posterior"
    )
    pairs = (
        mentions.join(occurrences, "key")
        .filter(is_candidate)
        .groupBy("entity", "prior", "term", "with_term")
        .agg(
            F.sum("copies").alias("together"), count_distinct("source").alias("sources")
        )
        .filter(col("sources") >= least_sources)
    )
    posterior = col("sources") / (col("sources") + term_doc_freq - col("together"))
    shares = pairs.select(
        "term", try_divide(log2(posterior / prior), -log2(prior)).alias("share")
    )
    return materialize(
        shares.filter(col("share") > max(above, 0))
        .groupBy("term")
        .agg(F.max("share").alias("share"))
    )


@frees_scratch
def sanitise(
    docs: DataFrame,
    most_disclosure: float = 0.8,
    everywhere: bool = False,
    shares: DataFrame | None = None,
    most_broadcast_terms: int = 1_000_000,
    deduplicated: bool = False,
) -> DataFrame:
    """Add the PII ``spans``, as ``kind, start, end`` with code point offsets, and the ``sanitised_text``.

    Identifier spans come first, ordered by kind and position, and are replaced by a placeholder such as ``[EMAIL]``.
    They are followed by ``term`` spans: words that disclose more than ``most_disclosure`` of some entity. Such a word
    is generalised to a prefix if the prefix is within that threshold, and otherwise replaced by ``[TERM]``. Terms are
    masked only in documents that contain an identifier, unless ``everywhere`` is set.

    ``shares`` is the output of `disclosures`; by default it is computed from ``docs``, passing on ``deduplicated``. Up
    to ``most_broadcast_terms`` risky terms are broadcast to every task; larger sets use a join, with the same result.
    Null text is treated as empty. All rows and columns are preserved, except that output columns overwrite those with
    the same name.
    """
    shares = (
        disclosures(docs, above=most_disclosure, deduplicated=deduplicated)
        if shares is None
        else shares
    )
    risky_terms = shares.filter(col("share") > most_disclosure).select("term")
    if risky_terms.count() <= most_broadcast_terms:
        return annotate(
            docs,
            Sanitiser(np.sort(risky_terms.toArrow()["term"].to_numpy()), everywhere),
            SANITISED_SCHEMA,
        )

    text_terms = annotate(
        docs.select("text"),
        partial(term_sets, everywhere=everywhere),
        "terms array<bigint>",
    )
    terms = materialize(text_terms.select(text_key().alias("key"), "terms")).select(
        "key", explode("terms").alias("term")
    )
    matches = (
        skew_aware_join(terms, risky_terms, ["term"], "left_semi")
        .groupBy("key")
        .agg(collect_set("term").alias("terms"))
    )
    terms_col = unused_column_name(docs)
    with_terms = attach(docs, text_key(), materialize(matches), terms_col)
    sanitiser = Sanitiser(np.zeros(0, np.int64), everywhere)
    return annotate(
        with_terms, sanitiser, SANITISED_SCHEMA, col(terms_col)["terms"]
    ).drop(terms_col)


def _texts_with_entities(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` that contains ``entities``, with its ``key`` and number of ``copies``."""
    annotated = annotate(docs.select("text"), entity_sets, "entities array<bigint>")
    distinct_texts = (
        annotated.filter("size(entities) > 0")
        .groupBy(*annotated.columns)
        .agg(count("*").alias("copies"))
    )
    return materialize(distinct_texts.withColumn("key", text_key()))


def _assign_sources(texts: DataFrame) -> DataFrame:
    """Assign each text its near-duplicate cluster id as its ``source``."""
    clusters = duplicate_classes(texts.selectExpr("key AS doc_id", "text"))
    return clusters.selectExpr("doc_id AS key", "class_id AS source")


def _find_recurring_mentions(texts: DataFrame, least_sources: int) -> DataFrame:
    """Return a row per text and ``entity`` with enough sources, with the entity's document frequency as ``with_entity``.

    Entities that occur in exactly the same texts give every term the same share, so only one representative is kept.
    An address list repeated across several texts therefore costs no more than a single address.
    """
    mentions = texts.select(
        "key", "source", "copies", explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("count"),
        count_distinct("source").alias("sources"),
        bit_xor(xxhash64("key")).alias("texts_digest"),
    )
    entity_groups = entity_stats.filter(col("sources") >= least_sources).groupBy(
        "texts_digest", "count", "with_entity"
    )
    entities = materialize(entity_groups.agg(F.min("entity").alias("entity")))
    return skew_aware_join(
        mentions, entities.select("entity", "with_entity"), ["entity"], counts=entities
    )
