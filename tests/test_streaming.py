"""Tests for streaming jobs across batches, restarts and failures. Invalid payloads are synthetic."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from burstlens.operators.events import first_creations
from burstlens.plans import streams_sql
from burstlens.session import materialize
from burstlens.sources.feeds import FEEDS, RECENT_TAGS, REVISION_CREATE, message_field
from burstlens.sources.landing import LandingZone
from burstlens.sources.tables import read_table
from burstlens.streaming import monitor
from burstlens.streaming.listener import Listener
from burstlens.streaming.matching import FeedJoiner
from burstlens.streaming.replay import replay
from burstlens.streaming.scoring import LookbackScorer
from burstlens.streaming.settled import FinalizedHotPages
from tests.compare import assert_same_rows, run_sql
from tests.failures import stopped_after_commit_to
from tests.rows import (
    FileStreamSource,
    make_recent_change,
    make_revision_create,
    make_df,
    make_hot_hour,
    live,
    make_message,
    make_stump,
    make_tag_change,
    collect_tuples,
)

# Replaying by this hash expression delivers events in an order unrelated to event time.
OUT_OF_ORDER = "pmod(xxhash64(meta_id), 1000)"


def make_revision_message(message_id, rev_id, hour=0, **overrides):
    return make_message(
        message_id,
        "revisioncreate",
        make_revision_create(rev_id, live(hour), **overrides),
    )


def deliver_feeds(spark, folder, **batches):
    return {
        feed: FileStreamSource(spark, feed.name, folder).deliver(
            batches.get(feed.name, [])
        )
        for feed in FEEDS
    }


def test_listener_writes_exactly_once_after_mid_batch_failure(spark, folder):
    zone = LandingZone(spark, folder)
    source = FileStreamSource(spark, "feed_messages", folder)
    first_batch = [
        make_revision_message(1, 10),
        make_revision_message(2, 10),
        make_message(3, "recenttags", make_tag_change(10, live(), [])),
    ]
    with stopped_after_commit_to("revisioncreate"):
        Listener(zone).start(source.deliver(first_batch)).awaitTermination()
    second_batch = [
        make_message(4, "revisioncreate", '{"cut'),
        make_revision_message(5, 11),
    ]
    Listener(zone).start(source.deliver(second_batch)).awaitTermination()
    assert collect_tuples(zone.table(REVISION_CREATE).read(), "message_id") == [
        (1,),
        (2,),
        (5,),
    ]
    assert collect_tuples(zone.table(RECENT_TAGS).read(), "message_id") == [(3,)]


def test_listener_in_merge_mode_deduplicates_events_and_quarantines_bad_records(
    spark, folder
):
    zone = LandingZone(spark, folder)
    source = FileStreamSource(spark, "feed_messages", folder)
    zone.import_rows(
        {
            REVISION_CREATE: make_df(
                spark, "revisioncreate", [make_revision_create(9, live())] * 2
            )
        }
    )
    listener = Listener(zone, [REVISION_CREATE], merge=True)
    first_batch = [
        make_revision_message(5, 9),
        make_revision_message(7, 10),
        make_revision_message(8, None),
        make_message(9, "revisioncreate", "[]"),
    ]
    with stopped_after_commit_to("quarantine"):
        listener.start(source.deliver(first_batch)).awaitTermination()
    listener.start(
        source.deliver([make_revision_message(6, 10), make_revision_message(10, 10)])
    ).awaitTermination()
    landed_df = zone.table(REVISION_CREATE).read()
    assert collect_tuples(landed_df, "rev_id", "message_id") == [(9, None), (10, 6)]
    rejected = collect_tuples(
        zone.quarantine().read(), "message_id", "reason", "payload"
    )
    assert rejected == [
        (8, "missing_key", first_batch[2]["payload"]),
        (9, "invalid", "[]"),
    ]


def test_fresh_start_replays_only_the_lookback_window_then_resumes(spark, folder):
    zone = LandingZone(spark, folder)
    source = FileStreamSource(spark, "feed_messages", folder)
    listener = Listener(zone, [REVISION_CREATE])
    listener.start(
        source.deliver([make_revision_message(n, n, hour=n) for n in (3, 4)])
    ).awaitTermination()
    for _ in range(2):
        listener.start(source.stream(), fresh_at=live(20)).awaitTermination()
        assert collect_tuples(zone.table(REVISION_CREATE).read(), "rev_id") == [(4,)]
    listener.start(source.deliver([make_revision_message(5, 5, 5)])).awaitTermination()
    assert collect_tuples(zone.table(REVISION_CREATE).read(), "rev_id") == [(4,), (5,)]


def test_listener_filters_by_custom_namespace_or_predicate(spark, folder):
    messages = [
        make_message(1, "recenttags", make_tag_change(1, live(), [], page_namespace=4)),
        make_message(
            2,
            "recenttags",
            {"meta_domain": "other", "performer": {"user_is_bot": True}},
        ),
        make_message(
            3,
            "recenttags",
            make_tag_change(3, live(), [], performer={"user_is_bot": None}),
        ),
        make_message(4, "recenttags", '{"performer": {"user_is_bot": true}} and more'),
    ]
    stream_df = FileStreamSource(spark, "feed_messages", folder).deliver(messages)
    cases = {
        1: {"namespace": 4},
        2: {"keep": message_field("performer.user_is_bot", "boolean")},
    }
    for expected_id, options in cases.items():
        zone = LandingZone(spark, f"{folder}/{expected_id}")
        Listener(zone, [RECENT_TAGS], **options).start(stream_df).awaitTermination()
        assert collect_tuples(zone.table(RECENT_TAGS).read(), "message_id") == [
            (expected_id,)
        ]


def test_running_monitor_updates_alerts_when_late_data_puts_earlier_hour_over_threshold(
    spark, folder
):
    source = FileStreamSource(spark, "revisioncreate", folder)
    view = monitor.alerts()
    job = monitor.Monitor(spark, folder, [view])
    query = job.start(
        source.deliver(make_hot_hour(0, 2, revisions=14)), every="50 milliseconds"
    )

    def process_and_collect_alerts(events):
        source.deliver(events)
        query.processAllAvailable()
        return [
            hour
            for (hour,) in collect_tuples(job.table(view).read(), "event_timestamp")
        ]

    try:
        assert process_and_collect_alerts(make_hot_hour(100, 9)) == [live(9)]
        assert process_and_collect_alerts(make_hot_hour(200, 18)) == [live(9)]
        late_event = make_revision_create(99, live(2, 30), late=timedelta(hours=16))
        assert process_and_collect_alerts([late_event]) == [live(2), live(18)]
    finally:
        query.stop()


@pytest.mark.parametrize("last_table", ["ledger", "arrivals"])
def test_reprocessing_a_batch_is_idempotent(spark, folder, last_table):
    views = [monitor.arrivals(), monitor.page_stats()]
    source = FileStreamSource(spark, "revisioncreate", folder)
    job = monitor.Monitor(spark, folder, views)
    too_late_event = make_revision_create(
        2, live(), late=timedelta(hours=16, seconds=1)
    )
    with stopped_after_commit_to(last_table):
        job.start(
            source.deliver([make_revision_create(1, live())] * 2 + [too_late_event])
        ).awaitTermination()
    job.start(
        source.deliver([make_revision_create(3, live(), late=timedelta(hours=1))])
    ).awaitTermination()
    assert collect_tuples(job.table(views[0]).read()) == [(live(), 2, 1, 1, 1)]
    assert collect_tuples(job.table(views[1]).read(), "rev_cnt") == [(2,)]


def test_monitor_deduplicates_revisions_days_apart_and_still_updates_old_hours(
    spark, folder
):
    source = FileStreamSource(spark, "revisioncreate", folder)
    view = monitor.site_stats()
    job = monitor.Monitor(spark, folder, [view])
    for events in (
        [make_revision_create(1, live(0))],
        [make_revision_create(2, live(100))],
        [make_revision_create(3, live(199))],
    ):
        job.start(source.deliver(events)).awaitTermination()
    job.start(
        source.deliver(
            [make_revision_create(1, live(200)), make_revision_create(4, live(0))]
        )
    ).awaitTermination()
    volumes = collect_tuples(job.table(view).read(), "event_timestamp", "rev_vol")
    assert volumes == [(live(0), 2), (live(100), 1), (live(199), 1)]


def test_earlier_event_retracts_superseded_revision_from_all_views(spark, folder):
    views = [monitor.alerts(), monitor.site_stats(), monitor.peaks()]
    source = FileStreamSource(spark, "revisioncreate", folder)
    job = monitor.Monitor(spark, folder, views)
    job.start(
        source.deliver([*make_hot_hour(0, 5), make_revision_create(50, live(7))])
    ).awaitTermination()
    job.start(
        source.deliver([make_revision_create(n, live(1), "Other") for n in (0, 50)])
    ).awaitTermination()
    alerts, site_stats, peaks = (
        collect_tuples(job.table(view).read()) for view in views
    )
    assert alerts == []
    assert site_stats == [(live(1), 1, 0, 2), (live(5), 1, 0, 14)]
    assert peaks == [(live(1), "Other", 2, 2, 0), (live(5), "Page", 14, 10, 10)]


def test_views_match_reference_sql_with_out_of_order_events(spark, folder, odd_dir):
    cases = [
        (monitor.alerts(), streams_sql.STREAM_FIRST_ALERT),
        (monitor.hot_pages(), streams_sql.STREAM_HOT_PAGES),
        (monitor.arrivals(), streams_sql.STREAM_LATE_REVISIONS),
        (monitor.site_stats(), streams_sql.STREAM_SITE_STATS),
        (monitor.page_stats(), streams_sql.STREAM_PAGE_STATS_UPSERT),
        (monitor.peaks(), streams_sql.STREAM_MAX_BURST),
    ]
    job = monitor.Monitor(spark, folder, [view for view, _ in cases])
    replay(
        [read_table(spark, odd_dir, "revisioncreate")],
        job.start,
        f"{folder}/in",
        OUT_OF_ORDER,
        3,
    )
    for view, sql in cases:
        expected = run_sql(odd_dir, sql.replace("AS alert_hour", "")).select(
            list(view.columns)
        )
        assert_same_rows(job.table(view).read().toArrow(), expected)


def test_feed_join_matches_reference_sql_with_out_of_order_events(
    spark, folder, odd_dir
):
    joiner = FeedJoiner(spark, folder)

    def start_query(*streams):
        return joiner.start(dict(zip(FEEDS, streams)))

    feed_dfs = [read_table(spark, odd_dir, feed.name) for feed in FEEDS]
    replay(feed_dfs, start_query, f"{folder}/in", OUT_OF_ORDER, 3)
    expected = run_sql(odd_dir, streams_sql.STREAM_JOIN_FEEDS)
    assert_same_rows(joiner.revisions().read().toArrow(), expected)


def test_revision_is_emitted_immediately_and_enriched_by_later_events(spark, folder):
    joiner = FeedJoiner(spark, folder)
    columns = ("rev_id", "revision_tags", "bytes_diff")
    first_batch = {
        "revisioncreate": [make_revision_create(1, live())],
        "recenttags": [make_tag_change(2, live(), ["early"])],
    }
    with stopped_after_commit_to("revisions"):
        joiner.start(deliver_feeds(spark, folder, **first_batch)).awaitTermination()
    assert collect_tuples(joiner.revisions().read(), *columns) == [(1, [], None)]
    second_batch = {
        "revisioncreate": [make_revision_create(2, live())],
        "recentchange": [make_recent_change(1, live(16), 5, 8)],
    }
    joiner.start(deliver_feeds(spark, folder, **second_batch)).awaitTermination()
    assert collect_tuples(joiner.revisions().read(), *columns) == [
        (1, [], 3),
        (2, ["early"], None),
    ]


def test_events_redelivered_days_later_preserve_joined_fields(spark, folder):
    joiner = FeedJoiner(spark, folder)
    columns = ("rev_id", "revision_tags", "bytes_diff")
    batches = [
        {
            "revisioncreate": [
                make_revision_create(1, live()),
                make_revision_create(2, live()),
            ],
            "recenttags": [make_tag_change(1, live(), ["mw-undo"])],
            "recentchange": [make_recent_change(1, live(), 5, 8)],
        },
        {"revisioncreate": [make_revision_create(3, live(100))]},
        {
            "revisioncreate": [make_revision_create(1, live())],
            "recenttags": [make_tag_change(2, live(), ["late"])],
        },
    ]
    for batch in batches:
        joiner.start(deliver_feeds(spark, folder, **batch)).awaitTermination()
    expected = [(1, ["mw-undo"], 3), (2, ["late"], None), (3, [], None)]
    assert collect_tuples(joiner.revisions().read(), *columns) == expected


def test_batch_deduplicates_revisions_once_and_materializes_only_prior_events(
    spark, folder
):
    joiner = FeedJoiner(spark, folder)
    eval_count = spark.sparkContext.accumulator(0)
    materialized_counts = []
    counting_udf = F.udf(
        lambda _: eval_count.add(1) or True, "boolean"
    ).asNondeterministic()
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    def spy_first_creations(df):
        return first_creations(df).filter(counting_udf("rev_id"))

    def spy_materialize(df):
        materialized_counts.append(df.count())
        return materialize(df)

    with (
        patch("burstlens.operators.events.first_creations", spy_first_creations),
        patch("burstlens.streaming.matching.materialize", spy_materialize),
    ):
        for rev_ids in ([1, 2, 3], [3, 4, 5]):
            feeds = deliver_feeds(
                spark,
                folder,
                revisioncreate=[make_revision_create(n, live()) for n in rev_ids],
                recenttags=[make_tag_change(n, live(), ["a"]) for n in rev_ids],
                recentchange=[make_recent_change(n, live(), 5, 8) for n in rev_ids],
            )
            joiner.start(feeds).awaitTermination()
    assert (eval_count.value, materialized_counts) == (6, [3])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_joiner_handles_duplicates_and_nulls_after_failure_between_commits(
    spark, folder
):
    joiner = FeedJoiner(spark, folder)
    edge_case_events = {
        "revisioncreate": [
            *[make_revision_create(1, live())] * 2,
            make_revision_create(2, live(), None, None),
            make_revision_create(3, live(), meta_dt=None),
            make_revision_create(None, live()),
        ],
        "recenttags": [
            *[make_tag_change(1, live(), ["a", None])] * 2,
            make_tag_change(2, live(), None),
        ],
        "recentchange": [
            *[make_recent_change(1, live(), 5, 8)] * 2,
            make_recent_change(None, live(), 1, 2),
        ],
    }
    with stopped_after_commit_to("events"):
        joiner.start(
            deliver_feeds(spark, folder, **edge_case_events)
        ).awaitTermination()
    for _ in range(2):
        joiner.start(deliver_feeds(spark, folder)).awaitTermination()
    columns = ("rev_id", "page_title", "revision_tags", "bytes_diff")
    for df in (joiner.revisions().read(), joiner.revisions().log.read()):
        assert collect_tuples(df, *columns) == [
            (1, "Page", ["a"], 3),
            (2, None, [], None),
        ]


def test_scorer_expires_old_hours_and_loads_new_model_version(spark, folder):
    trees = [make_stump(1, "rev_cnt_cur", 99.0, 0.2, 0.2)]
    scorer = LookbackScorer(spark, folder, lambda: make_df(spark, "model_trees", trees))
    first_batch = [
        make_revision_create(99, live(0), "A"),
        *make_hot_hour(0, 6, "A", revisions=16),
    ]
    with stopped_after_commit_to("predictions"):
        scorer.start(
            deliver_feeds(spark, folder, revisioncreate=first_batch)
        ).awaitTermination()
    assert collect_tuples(scorer.predictions().read()) == [
        (live(6, 15), live(6), "A", 15, 0.2, 0)
    ]

    trees.append(make_stump(2, "rev_cnt_cur", 99.0, 0.8, 0.8, version=2))
    second_batch = [
        make_revision_create(199, live(20), "B"),
        *make_hot_hour(100, 30, "B", revisions=16),
    ]
    scorer.start(
        deliver_feeds(spark, folder, revisioncreate=second_batch)
    ).awaitTermination()
    assert collect_tuples(scorer.predictions().read()) == [
        (live(30, 15), live(30), "B", 15, 0.8, 1)
    ]


def test_finalized_hour_is_written_once_after_grace_period(spark, folder):
    source = FileStreamSource(spark, "revisioncreate", folder)
    job = FinalizedHotPages(spark, folder)

    def process_and_collect(*events):
        job.start(source.deliver(events)).awaitTermination()
        return collect_tuples(job.read())

    def make_delayed_revision(rev_id, delay_minutes, title="Page"):
        return make_revision_create(
            rev_id, live(5, 5), title, late=timedelta(minutes=delay_minutes)
        )

    # Fourteen revisions plus a duplicate with a different event ID stay below the burst threshold.
    below_threshold = [
        *make_hot_hour(100, 5, "Calm", revisions=14),
        make_delayed_revision(100, 1, "Calm"),
    ]
    assert (
        process_and_collect(
            *make_hot_hour(0, 5) * 2,
            *below_threshold,
            make_delayed_revision(20, 35),
            make_delayed_revision(21, 85),
        )
        == []
    )
    expected = [(live(5), "Page", 17, 3)]
    assert (
        process_and_collect(make_delayed_revision(22, 86), *make_hot_hour(200, 7))
        == expected
    )
    assert process_and_collect(make_delayed_revision(23, 0)) == expected
    for _ in range(2):
        job.finish()
        assert collect_tuples(job.read()) == [*expected, (live(7), "Page", 15, 2)]
