"""Tests for backtesting multiple live runs in one query plan. All test data is synthetic."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from burstlens.operators import keyed
from burstlens.operators.features import describe
from burstlens.operators.live import (
    LiveRuns,
    compute_hot_page_features,
    get_recent_revisions,
)
from burstlens.sources.feeds import FEEDS
from tests.rows import (
    make_recent_change,
    make_revision_create,
    make_df,
    make_hot_hour,
    live,
    make_tag_change,
    collect_tuples,
)

RUNS = LiveRuns(tuple(live(hour) for hour in (10, 12, 20)), as_arrived=True)
HOUR = timedelta(hours=1)
NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def make_landing_tables(spark, **events_by_feed):
    return {
        feed: make_df(spark, feed.name, events_by_feed.get(feed.name, []))
        for feed in FEEDS
    }


def count_shuffle_records(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_records_written(plan_node):
        metric = plan_node.metrics().get("shuffleRecordsWritten")
        children = plan_node.children()
        child_total = sum(
            sum_records_written(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "few_rows", [keyed.FEW_ROWS, 6, 0], ids=["none", "some", "all"]
)
def test_runs_are_point_in_time_correct_regardless_of_hot_keys(
    spark, monkeypatch, few_rows
):
    monkeypatch.setattr(keyed, "FEW_ROWS", few_rows)
    feeds = make_landing_tables(
        spark,
        revisioncreate=[
            *[make_revision_create(1, live(9))] * 2,
            make_revision_create(2, live(3), "Old"),
            make_revision_create(2, live(11), "Restated"),
            make_revision_create(3, live(9), None, late=2 * HOUR),
            make_revision_create(4, live(9), meta_dt=None),
            make_revision_create(None, live(9)),
        ],
        recenttags=[
            *[make_tag_change(1, live(9), ["b", None])] * 2,
            make_tag_change(1, live(9), ["a"], late=2 * HOUR),
            make_tag_change(3, live(9), None),
            make_tag_change(None, live(9), ["orphan"]),
        ],
        recentchange=[
            make_recent_change(1, live(3), 5, 8),
            make_recent_change(1, live(9), 5, 6),
            make_recent_change(3, live(13), None, 6),
            make_recent_change(None, live(9), 1, 2),
        ],
    )
    columns = (
        "as_of",
        "rev_id",
        "page_title",
        "revision_tags",
        "revision_text_bytes_diff",
    )
    assert collect_tuples(get_recent_revisions(feeds, RUNS), *columns) == [
        (live(10), 1, "Page", ["b"], 3),
        (live(10), 2, "Old", [], None),
        (live(12), 1, "Page", ["a", "b"], 3),
        (live(12), 2, "Old", [], None),
        (live(12), 3, None, [], None),
        (live(20), 1, "Page", ["a", "b"], 1),
        (live(20), 2, "Restated", [], None),
        (live(20), 3, None, [], None),
    ]
    assert get_recent_revisions(make_landing_tables(spark), RUNS).isEmpty()


def test_each_event_is_shuffled_once_across_all_runs(spark, set_conf):
    set_conf(NO_BROADCAST_OR_AQE)
    feeds = make_landing_tables(
        spark,
        revisioncreate=[make_revision_create(n, live(9)) for n in range(20)],
        recenttags=[make_tag_change(n, live(9), ["a"]) for n in range(20)],
        recentchange=[make_recent_change(n, live(9), 1, 2) for n in range(20)],
    )
    assert count_shuffle_records(get_recent_revisions(feeds, RUNS)) == 60


@pytest.mark.parametrize("rev_id", [1, None])
def test_skewed_or_null_revision_key_does_not_inflate_shuffle(spark, set_conf, rev_id):
    set_conf(NO_BROADCAST_OR_AQE)
    skewed_events = [
        make_recent_change(rev_id, live(9, 0, n), 1, 2 + n)
        for n in range(keyed.FEW_ROWS)
    ]
    feeds = make_landing_tables(
        spark,
        revisioncreate=[make_revision_create(1, live(9))],
        recentchange=skewed_events,
    )
    assert count_shuffle_records(get_recent_revisions(feeds, RUNS)) < 20


def test_pages_hot_during_warm_up_are_filtered_before_computing_features(spark):
    events = [
        make_revision_create(999, live(0), "Early"),
        *make_hot_hour(0, 4, "Early"),
        *make_hot_hour(100, 5, "Timely"),
    ]
    with patch("burstlens.operators.live.describe", wraps=describe) as spy:
        features_df = compute_hot_page_features(
            make_landing_tables(spark, revisioncreate=events), RUNS
        )
    for df in (features_df, spy.call_args.args[1]):
        assert collect_tuples(df, "as_of", "page_title") == [
            (live(10), "Timely"),
            (live(12), "Timely"),
        ]
