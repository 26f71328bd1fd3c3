"""Test that multi-pass operators return the same result when executor state is lost after every pass."""

import pytest

from rallynest.llm import (
    near_duplicates,
    packing,
    queries,
    repeats,
    sanitisation,
    threads,
)
from rallynest.llm.schemas import CONVERSATIONS
from rallynest.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.test_recovery import simulate_executor_loss, with_executor_loss_after


def short_and_long_threads(spark, folder):
    return threads.link_replies(
        read_table(spark, folder, CONVERSATIONS), short_conversation_bytes=2_500
    )


REPORTS = {
    near_duplicates: queries.near_duplicate_classes,
    packing: queries.sequence_layout,
    repeats: queries.repeated_passages,
    sanitisation: queries.personal_data,
    threads: short_and_long_threads,
}


@pytest.mark.parametrize("module", REPORTS, ids=lambda module: module.__name__)
def test_recovers_from_shared_storage_after_executor_loss(
    spark, small_data, monkeypatch, module
):
    losses = []
    expected = REPORTS[module](spark, small_data)
    monkeypatch.setattr(
        module,
        "materialize",
        with_executor_loss_after(spark, module.materialize, losses),
    )
    result = REPORTS[module](spark, small_data)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
    assert len(losses) > 1
