"""Test hourly activity, burst detection and features against manually verified values."""

from datetime import datetime, timedelta

import pytest

from burstlens.config import BurstRule, FeatureSettings, Period
from burstlens.operators import activity, bursts, counts, features, labels
from burstlens.operators.features import FEATURES
from burstlens.operators.live import LiveRuns, compute_hot_page_features
from burstlens.operators.revisions import filter_article_events, filter_titled_in_period
from burstlens.sources.feeds import FEEDS
from tests import rows
from tests.rows import august, make_burst, edit, make_df, label, collect_tuples

MONTH = Period.month(2025, 8)


@pytest.fixture
def history(spark):
    return lambda events: make_df(spark, "edit_history", events)


def test_burst_must_meet_revision_and_editor_thresholds(history):
    events = (
        make_burst(0, "Both")
        + make_burst(0, "One editor", editors=1)
        + make_burst(0, "Few", revisions=14)
    )
    assert collect_tuples(bursts.find_bursts(history(events)), "page_title") == [
        ("Both",)
    ]
    assert bursts.find_bursts(history(events), BurstRule(14, 1)).count() == 3


def test_null_editors_included_in_site_stats_and_page_counts_but_not_page_stats(
    history,
):
    revisions = history(
        [edit(august(), editor=name) for name in ("Ann", "Ann", None, None)]
    )
    assert collect_tuples(activity.site_stats(revisions), "rev_vol") == [(4,)]
    assert collect_tuples(
        counts.compute_page_counts(revisions), "revision_count", "num_unique_users"
    ) == [(4, 2)]
    assert collect_tuples(activity.page_stats(revisions), "rev_cnt", "user_cnt") == [
        (2, 1)
    ]


def test_page_counts_use_first_non_null_title_and_last_non_null_flag(history):
    events = [
        edit(august(0, 0), None, page_is_deleted=True),
        edit(august(0, 1), "Second", revision_id=9, page_is_deleted=False),
        edit(august(0, 1), "Zeroth", revision_id=None),
        edit(august(0, 2), "Last"),
    ]
    counts_df = counts.compute_page_counts(history(events))
    assert collect_tuples(counts_df, "page_title", "page_is_deleted") == [
        ("Zeroth", False)
    ]


def test_nonstandard_bin_widths_align_to_midnight_of_first_day(history):
    counts_df = counts.compute_page_counts(
        history([edit(august(30)), edit(august(50))]), timedelta(hours=7)
    )
    assert collect_tuples(counts_df, "event_timestamp") == [
        (august(24),),
        (august(45),),
    ]


def test_filters_article_events_by_entity(history):
    events = [edit(august()), edit(august(), "Moved", event_entity="page")]
    assert collect_tuples(
        filter_article_events(history(events), "page"), "page_title"
    ) == [("Moved",)]


@pytest.mark.parametrize(
    ("minutes", "slot_minutes", "length", "expected"),
    [
        ([0, 9, 10], 1, 10, [(2, 9)]),
        ([59, 59, 59, 60, 60, 60], 1, 10, [(3, 0), (3, 59)]),
        ([4, 5, 14, 14, 15], 5, 2, [(3, 2)]),
    ],
)
def test_peaks_respect_window_length_and_hour_boundaries(
    history, minutes, slot_minutes, length, expected
):
    slots = activity.count_slot_revisions(
        history([edit(august(0, m)) for m in minutes]), slot_minutes
    )
    assert (
        collect_tuples(activity.peaks(slots, length), "max_burst", "peak_slot")
        == expected
    )


def test_alerts_are_throttled_per_page(history):
    events = [
        event for hour in (0, 15, 16, 20, 31, 40) for event in make_burst(hour)
    ] + make_burst(15, "B")
    alerts = bursts.throttle_alerts(
        bursts.find_bursts(history(events)), timedelta(hours=16)
    )
    expected = [("B", august(15)), *(("Page", august(hour)) for hour in (0, 16, 40))]
    assert collect_tuples(alerts, "page_title", "event_timestamp") == expected


def test_trend_features_match_known_values(history):
    events = (
        make_burst(6, revisions=20)
        + make_burst(7, revisions=3)
        + make_burst(9, revisions=7)
        + make_burst(10)
    )
    columns = [f"roll_count_{name}" for name in ("mean", "var", "skew", "kurt")]
    trends = features.compute_burst_trends(history(events), MONTH)
    first, second = collect_tuples(
        trends, *columns, "ema_count_mean", "ema_count_var", "count_3hr_slope"
    )
    assert first == pytest.approx(
        (3.333333, 66.666667, 2.44949, 6, 6.313183, 108.225989, 20 / 3)
    )
    assert second == pytest.approx(
        (7.5, 69.1, 0.752085, -1.219127, 7.704383, 58.519831, 4)
    )


def test_settings_control_warm_up_peak_window_and_title_year(history):
    revisions = history(make_burst(3, "Cup 1999", revisions=60))
    assert features.compute_burst_features(revisions, MONTH).isEmpty()
    settings = FeatureSettings(
        window_hours=4, slot_minutes=15, peak_slots=2, title_year=1999
    )
    features_df = features.compute_burst_features(revisions, MONTH, settings=settings)
    columns = ("roll_count_mean", "max_burst_cur", "cur_yr_in_title")
    assert collect_tuples(features_df, *columns) == [(15, 30, True)]


def test_out_of_period_label_does_not_misalign_features(spark, history):
    period = Period(august(24, 30), august(48))
    events = (
        make_burst(10) + make_burst(29, revisions=20) + make_burst(40, revisions=30)
    )
    sheet = make_df(
        spark, "burst_labels", [label(hour, august(hour)) for hour in (10, 29, 40)]
    )
    training_df = labels.training_rows(
        filter_titled_in_period(history(events), period), sheet, period
    )
    assert collect_tuples(training_df, "label_id", "rev_cnt_cur") == [
        (29, 20),
        (40, 30),
    ]


def test_dump_and_live_feeds_produce_identical_features(spark, history):
    timestamps = [august(0, 5), august(3, 1), *(august(6, 2 * n) for n in range(18))]
    events = []
    feeds = {feed.name: [] for feed in FEEDS}
    for n, time in enumerate(timestamps):
        editor = f"E{n % 3}"
        tags = [["mw-undo"], ["mobile edit", "mobile web edit"], []][n % 3]
        fields = {"revision_text_bytes": 100 + n, "revision_text_bytes_diff": n}
        fields |= {
            "revision_is_identity_revert": n % 3 == 0,
            "event_user_is_permanent": True,
        }
        events.append(edit(time, editor=editor, revision_tags=",".join(tags), **fields))
        feeds["revisioncreate"].append(
            rows.make_revision_create(n, time, editor=editor, rev_len=100 + n)
        )
        feeds["recenttags"].append(rows.make_tag_change(n, time, tags))
        feeds["recentchange"].append(rows.make_recent_change(n, time, 100, 100 + n))
    feed_dfs = {feed: make_df(spark, feed.name, feeds[feed.name]) for feed in FEEDS}
    live_features = collect_tuples(
        compute_hot_page_features(feed_dfs, LiveRuns((august(7),))), *FEATURES
    )
    assert (
        live_features
        == collect_tuples(
            features.compute_burst_features(history(events), MONTH), *FEATURES
        )
        != []
    )


def test_period_and_feature_settings_validation():
    assert Period.month(2025, 12) == Period(datetime(2025, 12, 1), datetime(2026, 1, 1))
    assert Period(august(0, 59), august(1, 1)).hours == 2
    with pytest.raises(ValueError, match="end after"):
        Period(august(), august())
    with pytest.raises(ValueError, match="divide an hour"):
        FeatureSettings(slot_minutes=7)
