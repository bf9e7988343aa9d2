"""Tests for per-batch keyed state lookups and for resuming a job from an older state format."""

from flowledger import Warehouse
from flowledger.operators.facts import FEED
from flowledger.plans import change_log
from flowledger.plans.change_log import ChangeLog
from flowledger.streaming.inbox import FeedReplay, run_replays
from flowledger.streaming.payments import IngestionJob
from tests.comparing import assert_same_rows
from tests.drops import payment


def test_state_lookup_returns_only_previously_seen_keys_in_the_batch(
    spark, messages, tmp_path
):
    known_keys_per_batch = []

    class SpyIngestionJob(IngestionJob):
        def handle(self, batch):
            known_keys_per_batch.append(
                {
                    row.fact_id
                    for row in batch.recalled.answers.filter(
                        "fact_id is not null"
                    ).collect()
                }
            )
            super().handle(batch)

    feed_df = messages([payment(i, "deposit", key) for i, key in enumerate("ABCADBDE")])
    job = SpyIngestionJob(Warehouse(spark, tmp_path / "out"))
    replay = FeedReplay(feed_df, "payment_feed", [2, 4])
    run_replays(job, replay.stream, [replay])
    assert known_keys_per_batch == [set(), {"A"}, {"B", "D"}]
    assert_same_rows(
        job.warehouse.read(FEED.live_table).select("message_id"), zip([0, 1, 2, 4, 7])
    )


def test_legacy_state_format_is_rebuilt_without_duplicating_facts(
    spark, messages, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "out")
    IngestionJob(warehouse).apply(messages([payment(1, "deposit", "A")]))
    legacy_metadata = {
        name: value
        for name, value in warehouse.entry(change_log.METADATA_KEY).items()
        if name != "state_format"
    }
    warehouse.enter({change_log.METADATA_KEY: legacy_metadata})
    IngestionJob(warehouse).apply(
        messages([payment(2, "deposit", "A"), payment(3, "deposit", "B")])
    )
    assert ChangeLog.of(warehouse).name != legacy_metadata["name"]
    assert_same_rows(
        warehouse.read(FEED.live_table).select("message_id", "fact_id"),
        [(1, "A"), (3, "B")],
    )
