"""Test MinHash signatures against weighted Jaccard similarity, and duplicate classes against all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from rallynest.llm import near_duplicates, queries
from rallynest.llm.arrays import Bags, sizes_to_offsets
from rallynest.llm.bag_minhash import compute_signatures
from rallynest.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from rallynest.llm.schemas import DOCUMENTS
from rallynest.session import create_literal_df
from rallynest.sources.tables import read_table
from tests.compare import assert_no_orphaned_scratch_tables, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    replace_words,
    prose,
    with_clashing_columns,
)


def signatures_of(size, *bags):
    tokens, counts = zip(*(entry for bag in bags for entry in bag.items()))
    return compute_signatures(
        Bags(
            np.array(tokens, np.uint64),
            np.array(counts),
            sizes_to_offsets(list(map(len, bags))),
        ),
        size,
    )


def assert_classes_equal_brute_force(result, texts):
    expected = brute_force.duplicate_classes(texts)
    assert collect_by_doc_id(result, "class_id", "class_size") == [
        (class_id, expected.count(class_id)) for class_id in expected
    ]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 1_000_000, 2: 3}, {1: 700_001, 3: 50_000}),
        ({1: 3, 2: 1, 3: 9}, {1: 1, 2: 6, 4: 2}),
        (dict.fromkeys(range(90_000), 1), dict.fromkeys(range(10_000, 100_000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(left, right):
    similarity = (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()
    left_sig, right_sig = signatures_of(10_000, left, right)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        similarity, abs=4 * np.sqrt(similarity * (1 - similarity)) / 100
    )


def test_signatures_are_consistent_under_union_and_independent_of_batch():
    rng = Random(0)
    for _ in range(100):
        left, right = (
            Counter(rng.choices(range(30), k=rng.randint(1, 90))) for _ in range(2)
        )
        left_sig, _, right_sig, union_sig = signatures_of(
            16, left, {}, right, left | right
        )
        assert ((union_sig == left_sig) | (union_sig == right_sig)).all()
        assert np.array_equal(left_sig, signatures_of(16, left)[0])


def test_classes_are_transitive_and_respect_weights_and_exact_threshold(
    own_scratch, tmp_path
):
    base = prose("base", 104)
    long_text = prose("long", 60_000)
    chain = [
        replace_words(base, *range(10, 10 + 10 * edits, 10))
        for edits in (0, 2, 4, 6, 9)
    ]
    at_threshold = [
        prose(size, num_words) for size in (84, 83) for num_words in (104, size)
    ]
    repetitive_texts = [
        " ".join([prose("refrain", 9)] * repeats) for repeats in (10, 11, 30)
    ]
    texts = [
        *chain,
        base.upper().replace("É", "é").replace("Ü", "ü"),
        *at_threshold,
        *repetitive_texts,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        long_text,
        replace_words(long_text, *range(0, 3_000)),
        replace_words(long_text[:200_000], 5) + prose("tail", 30_000),
    ]
    result = duplicate_classes(make_documents(own_scratch, texts))
    assert_classes_equal_brute_force(result, texts)
    assert collect_by_doc_id(result, "class_id")[:5] == [0, 0, 0, 0, 4]
    assert collect_by_doc_id(result, "class_id")[6:13] == [6, 6, 8, 9, 10, 10, 12]
    assert_no_orphaned_scratch_tables(result, tmp_path)


@pytest.mark.parametrize("first_part_rows", [3, 100])
def test_block_comparison_finds_pairs_missed_by_pivots(
    spark, monkeypatch, first_part_rows
):
    def sign_with_single_bucket(docs, similarity):
        return original_sign(docs, similarity).selectExpr(
            "doc_id", "key", "weight", "array(0L) AS buckets"
        )

    original_sign = near_duplicates._sign
    rng = Random(2)
    base = prose("base", 124)
    monkeypatch.setattr(near_duplicates, "_sign", sign_with_single_bucket)
    monkeypatch.setattr(near_duplicates, "FIRST_PART_ROWS", first_part_rows)
    texts = [
        replace_words(base, *rng.sample(range(5, 116, 10), 4)) for _ in range(24)
    ] + list(map(prose, range(5)))
    assert 8 < len(set(brute_force.duplicate_classes(texts))) < 22
    assert_classes_equal_brute_force(
        duplicate_classes(
            make_documents(spark, texts), SimilarityConfig(block_shingles=200)
        ),
        texts,
    )


def test_large_groups_of_copies_edits_and_boilerplate_skip_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_block_links")
    rng = Random(0)
    base = prose("base", 104)
    footer = prose("footer", 100)
    texts = [base] * 100 + [
        replace_words(base, *rng.sample(range(104), 2), mark=f"m{seed}x")
        for seed in range(150)
    ]
    texts += [f"{footer} own{seed} {prose(seed, 5 + seed % 60)}" for seed in range(150)]
    assert_classes_equal_brute_force(
        duplicate_classes(make_documents(spark, texts)), texts
    )


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    expected_rows = [(3, text), (3, other_text), (None, prose(3)), (8, None)]
    input_rows = [
        *expected_rows,
        *expected_rows,
        (None, text),
        (4, replace_words(text, 7)),
        (None, replace_words(other_text, 7)),
        (9, ""),
    ]
    docs, expected = (
        with_clashing_columns(
            create_literal_df(spark, rows, "doc_id bigint, text string"),
            "class_id",
            "is_kept",
        )
        for rows in (input_rows, expected_rows)
    )
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_classes_and_invalid_threshold_raises(spark):
    assert duplicate_classes(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_classes_match_brute_force_on_sample_documents(spark, small_data):
    texts = collect_by_doc_id(read_table(spark, small_data, DOCUMENTS), "text")
    assert_classes_equal_brute_force(
        queries.near_duplicate_classes(spark, small_data), texts
    )
