"""Test PII detection against reference regexes, and disclosure scores against hand-computed values.

All people and personal data are fictional.
"""

import hashlib
import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rallynest.llm import queries
from rallynest.llm.disclosure import term_sets
from rallynest.llm.identifiers import (
    IDENTIFIER_KINDS,
    canonicalise_identifier,
    find_identifiers,
)
from rallynest.llm.sanitisation import disclosures, sanitise
from rallynest.llm.schemas import DOCUMENTS
from rallynest.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_adds_columns_to_any_table,
    collect_by_doc_id,
    make_documents,
    prose,
)

FRAGMENTS = [
    *"@.+-_ (éa0٣",
    "a@b.c",
    "255",
    "256",
    "1.2.3",
    "0007.",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "12345678",
]

# The email address belongs to Quorvane of Marlowick. The town shares a prefix with other words, but the name does not.
SENDER = "Quorvane of Marlowick, at Q.V@example.org"
LETTERS = [f"{prose(seed, 20)} {SENDER}, says {prose(-seed, 20)}" for seed in range(6)]
UNRELATED_TEXTS = [
    f"{prose(seed, 300)} Market of stalls at noon, says one" for seed in range(100, 160)
]
CORPUS = [*LETTERS, "Only Quorvane knows", *UNRELATED_TEXTS]


def terms_of(text):
    return set(term_sets(pa.array([text or ""]), everywhere=True)["terms"][0].as_py())


def brute_force_pair_shares(texts):
    """Compute each term's maximum disclosure share over all entity-term pairs, without pruning."""
    entities = [
        {canonicalise_identifier(text, span) for span in find_identifiers(text or "")}
        for text in texts
    ]
    terms = list(map(terms_of, texts))
    class_ids = brute_force.duplicate_classes(texts)
    shares = {}
    for entity in set().union(*entities):
        prior = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        for term in set().union(*terms):
            doc_ids = [
                doc_id for doc_id, doc_terms in enumerate(terms) if term in doc_terms
            ]
            support = len(
                {class_ids[doc_id] for doc_id in doc_ids if entity in entities[doc_id]}
            )
            posterior = support / (
                support + sum(entity not in entities[doc_id] for doc_id in doc_ids)
            )
            if support >= 3 and posterior > prior:
                shares[term] = max(
                    shares.get(term, 0),
                    math.log2(posterior / prior) / -math.log2(prior),
                )
    return shares


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == brute_force.identifiers(text)


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "+7", "a@", "@a.", "0"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = f"{unit * 500_000} to jo@example.org"
    assert ("email", len(text) - 14, len(text)) in find_identifiers(text)


def test_disclosure_share_is_pointwise_mutual_information_over_information_content(
    spark,
):
    # The card number appears in 4 of 16 texts, in various formats. 'zed' appears in 6, of which 4 contain the card.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"]
    texts = [
        f"{prose(card, 300)} {word} zed {card}" for word, card in zip("abc", cards)
    ]
    texts += [f"zed d e {cards[0]}", "zed", "zed zed", *[None] * 10]
    shares = dict(disclosures(make_documents(spark, texts)).collect())
    expected_share = math.log2((4 / 6) / (4 / 16)) / math.log2(16 / 4)
    assert [shares[term] for term in terms_of("zed")] == pytest.approx(
        [expected_share] * 2
    )
    assert shares == pytest.approx(brute_force_pair_shares(texts))


def test_masks_name_hundreds_of_words_from_its_email_address(spark):
    letters = [
        f"Quorvane {prose(seed, 400, ['ka', 'lo', 'mi'])} q.v@example.org"
        for seed in range(3)
    ]
    unrelated_texts = [prose(seed, 400, ["ka", "lo", "mi"]) for seed in range(100, 130)]
    masked = [
        text.replace("Quorvane", "[TERM]").replace("q.v@example.org", "[EMAIL]")
        for text in letters
    ]
    assert (
        collect_by_doc_id(
            sanitise(make_documents(spark, letters + unrelated_texts)), "sanitised_text"
        )
        == masked + unrelated_texts
    )


@pytest.mark.parametrize("deduplicated", [False, True])
def test_distinct_documents_sharing_long_footer_count_as_separate_sources(
    spark, deduplicated
):
    bodies = [
        f"{prose(seed, 150, ['ka', 'lo', 'mi'])} {prose('footer', 450)}"
        for seed in range(33)
    ]
    texts = [f"Quorvane q.v@example.org {body}" for body in bodies[:3]] + bodies[3:]
    assert len(set(brute_force.duplicate_classes(texts[:3]))) == 3
    result = collect_by_doc_id(
        sanitise(make_documents(spark, texts), deduplicated=deduplicated),
        "sanitised_text",
    )
    assert result == [f"[TERM] [EMAIL] {body}" for body in bodies[:3]] + bodies[3:]


def test_near_duplicates_count_as_one_source(spark):
    letters = [
        f"Quorvane q.v@example.org {prose(0, 90)} {prose(seed, 9)}"
        for seed in range(1, 100)
    ]
    assert len(set(brute_force.duplicate_classes(letters))) == 1
    assert (
        disclosures(make_documents(spark, [*letters, "Another text"])).collect() == []
    )


@pytest.mark.parametrize("above", [0.3, 0.8])
def test_pair_pruning_does_not_change_disclosure_shares(at_scale, above):
    def make_emails(doc_id):
        return " ".join(
            f"a{step}@example.org b{step}@example.org"
            for step in (2, 5, 7, 11, 19)
            if doc_id % step == 1
        )

    texts = [
        f"name{doc_id % 7} town{doc_id % 10} {prose(doc_id, 60)} {make_emails(doc_id)}"
        for doc_id in range(36)
    ]
    texts += [texts[1], texts[1], f"{texts[8]} Bye", "name1", None]
    expected = {
        term: share
        for term, share in brute_force_pair_shares(texts).items()
        if share > above
    }
    assert expected and dict(
        disclosures(make_documents(at_scale, texts), above=above).collect()
    ) == pytest.approx(expected)


@pytest.mark.parametrize("most_broadcast_terms", [1_000, 0])
@pytest.mark.parametrize("everywhere", [False, True])
def test_quasi_identifiers_are_generalised_or_redacted(
    at_scale, everywhere, most_broadcast_terms
):
    result = sanitise(
        make_documents(at_scale, CORPUS),
        everywhere=everywhere,
        most_broadcast_terms=most_broadcast_terms,
    )
    spans, texts = zip(*collect_by_doc_id(result, "spans", "sanitised_text"))
    masked = [text.replace(SENDER, "[TERM] of Mar…, at [EMAIL]") for text in LETTERS]
    assert list(texts) == [
        *masked,
        "Only [TERM] knows" if everywhere else "Only Quorvane knows",
        *UNRELATED_TEXTS,
    ]
    matches = [(kind, LETTERS[0][start:end]) for kind, start, end in spans[0]]
    assert matches == [
        ("email", "Q.V@example.org"),
        ("term", "Quorvane"),
        ("term", "Marlowick"),
    ]


def test_duplicates_add_no_support_and_overlapping_identifiers_are_fully_masked(spark):
    long_text = prose(0, 100_000)
    texts = [LETTERS[0]] * 9 + [
        "😀 +4111 1111 1111 1111@10.0.0.1 or +44 20 7946 0000.",
        f"{long_text} 10.0.0.1",
        None,
    ]
    expected = [LETTERS[0].replace("Q.V@example.org", "[EMAIL]")] * 9 + [
        "😀 +[CARD] or [PHONE].",
        f"{long_text} [IP]",
        "",
    ]
    assert (
        collect_by_doc_id(sanitise(make_documents(spark, texts)), "sanitised_text")
        == expected
    )


def test_sanitise_handles_edge_cases_and_clashing_columns(at_scale):
    assert_adds_columns_to_any_table(
        sanitise, make_documents(at_scale, [*LETTERS, "-@-.-", *EDGE_CASE_TEXTS])
    )


def test_masks_identifier_in_text_without_words(spark):
    assert collect_by_doc_id(
        sanitise(make_documents(spark, ["_@-.-"])), "sanitised_text"
    ) == ["[EMAIL]"]


def test_personal_data_report_lists_identifiers_in_sample_documents(spark, medium_data):
    texts = collect_by_doc_id(read_table(spark, medium_data, DOCUMENTS), "text")
    report = collect_by_doc_id(
        queries.personal_data(spark, medium_data),
        "spans",
        "base_sha256",
        *(f"n_{kind}" for kind in IDENTIFIER_KINDS),
    )
    for (spans, digest, *counts), expected_spans in zip(
        report, map(brute_force.identifiers, texts), strict=True
    ):
        serialised = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert (
            spans.partition(",term")[0] == serialised
            and digest == hashlib.sha256(serialised.encode()).hexdigest()
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in IDENTIFIER_KINDS
        ]
    assert all(
        any(row[2 + index] for row in report) for index in range(len(IDENTIFIER_KINDS))
    )
