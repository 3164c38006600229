"""Test queries on small inputs against hand-computed results. Malformed lines are synthetic."""

from datetime import timedelta
from math import log, log1p

import pytest
from pytest import approx

from burstlens.operators.features import FEATURES
from burstlens.plans.catalog import all_queries
from tests import odd_tables
from tests.rows import (
    august,
    make_burst,
    make_recent_change,
    make_revision_create,
    dump_line,
    edit,
    make_hot_hour,
    label,
    make_leaf,
    live,
    make_stump,
    make_tag_change,
    collect_tuples,
)

BOT_EDITOR_FIELDS = {"event_user_is_bot_by_historical": "name"}
REV_COUNT_TREES = [make_stump(1, "rev_cnt_cur", 15.0, 0.25, 0.8)]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, **tables):
        data_dir = odd_tables.write(tables, tmp_path_factory.mktemp("tables"))
        return all_queries()[name](spark, data_dir)

    return run_query


def lines(**dumps):
    dated_lines = [
        (date, text) for date, raw_lines in dumps.items() for text in raw_lines
    ]
    return [
        {"line_id": n, "dump_date": date, "file_name": f"{date}.tsv", "line_text": text}
        for n, (date, text) in enumerate(dated_lines)
    ]


def make_line(title="Page", hour=0, **overrides):
    return dump_line(edit(august(hour), title, **overrides))


def make_labelled_bursts(*labels_and_sizes):
    """Build history and label rows for bursts ten hours apart, each on a separate page."""
    cases = list(enumerate(labels_and_sizes, 1))
    return {
        "edit_history": [
            row for n, (_, size) in cases for row in make_burst(10 * n, f"P{n}", size)
        ],
        "burst_labels": [
            label(n, august(10 * n), f"P{n}", label_value)
            for n, (label_value, _) in cases
        ],
    }


def test_rename_detection_compares_latest_well_formed_line_per_dump(run):
    older = [
        make_line("Old", 2),
        make_line("Older", 1),
        make_line("Same", page_id=2),
        make_line("Gone", page_id=3),
    ]
    newer = [
        make_line("Tie"),
        make_line("OLD"),
        make_line("Ragged", 9) + "\t",
        make_line("Same", page_id=2),
    ]
    labels = [label(1, None, "Old", "typo"), label(2, august(), "Old", sheet=2)]
    dumps = lines(a=older, b=[make_line("Between", page_id=2)], c=newer)
    result = run("renamed_pages_between_dumps", dump_lines=dumps, burst_labels=labels)
    assert collect_tuples(result) == [(1, "Old", "OLD", 2, 1)]


def test_audit_classifies_each_line_by_first_failed_check(run):
    raw_lines = [
        "",
        "only\tthree\tfields",
        make_line("Sandbox", event_entity="page", page_namespace=1),
        make_line("Sandbox", page_namespace=None),
        make_line("A/sandbox/b"),
        make_line("sandbox") + "\textra",
        make_line(None),
    ]
    assert collect_tuples(
        run("audit_dump_lines", dump_lines=lines(a=raw_lines)).drop("file_name")
    ) == [
        ("bad_timestamp", 1, 1, 0, 1),
        ("blank", 1, 1, 0, 0),
        ("junk_title", 1, 0, 0, 4),
        ("kept", 2, 0, 1, 5),
        ("not_article", 1, 0, 0, 3),
        ("not_revision", 1, 0, 0, 2),
    ]


def test_label_key_overlap_compares_each_sheet_with_candidates(run):
    labels = [label(1, august(0), sheet=1), label(2, august(0), verdict="?", sheet=1)]
    labels += [label(3, august(0, 1), sheet=2), label(4, None, sheet=3)]
    result = run("label_key_overlap", edit_history=make_burst(0), burst_labels=labels)
    assert collect_tuples(result.drop("page_title")) == [
        (1, august(0), "carried"),
        (2, august(0), "new"),
        (2, august(0, 1), "stale"),
        (3, august(0), "new"),
    ]


def test_labeled_page_history_returns_full_month_without_join_fan_out(run):
    times = [august(0, 59), august(0, 59), august(1), august(2, 30), august(744)]
    history = [*map(edit, times), edit(august(), "page")]
    labels = [label(1, august(0)), label(2, august(0)), label(3, august(2, 30))]
    result = run("labeled_page_history", edit_history=history, burst_labels=labels)
    expected_flags = [True, True, False, False]
    assert collect_tuples(result, "event_timestamp", "in_labeled_hour") == list(
        zip(times, expected_flags)
    )


def test_top_pages_report_share_of_top_n_and_site_totals(run):
    history = [edit(august(), f"P{n:02}") for n in range(30)] + [
        edit(august(), "z", None)
    ] * 6
    result = run("top_pages_per_hour", edit_history=history)
    result = collect_tuples(
        result, "page_rank", "page_title", "top_share", "site_share"
    )
    assert (len(result), result[0]) == (25, (1, "z", 6 / 30, 6 / 36))
    assert result[-1] == (25, "P23", 1 / 30, 1 / 36)


def test_burst_traffic_share_counts_null_editors_only_in_site_total(run):
    history = [
        *make_burst(0, revisions=16),
        edit(august(), editor=None),
        *[edit(august(), "B")] * 3,
    ]
    result = run("burst_traffic_share", edit_history=history)
    assert collect_tuples(result) == [(august(), "Page", 16, 2, "E0", 0.5, 20, 0.8)]


def test_bots_are_excluded_from_revision_and_editor_counts(run):
    history = [
        *make_burst(0, event_user_is_bot_by_historical=""),
        edit(august(0), **BOT_EDITOR_FIELDS),
    ]
    history += [
        *make_burst(1, editors=1),
        edit(august(1), **BOT_EDITOR_FIELDS),
        *make_burst(2, **BOT_EDITOR_FIELDS),
    ]
    assert collect_tuples(
        run("bursts_without_bots", edit_history=history).drop("page_title")
    ) == [
        (august(0), 16, 3, 15, 2, True),
        (august(1), 16, 2, 15, 1, False),
        (august(2), 15, 2, 0, 0, False),
    ]


def test_burst_minute_counts_are_zero_filled_and_include_rolling_counts(run):
    history = [
        edit(august(0, 59)),
        *make_burst(1),
        edit(august(1, 59, 59), editor=None),
    ]
    result = run("burst_minute_counts", edit_history=history)
    counts = [1] * 15 + [0] * 44 + [1]
    rolling_counts = [*range(1, 10), *[10] * 6, *range(9, 0, -1), *[0] * 35, 1]
    assert [row[2:] for row in collect_tuples(result)] == list(
        zip(range(60), counts, rolling_counts)
    )


def test_first_burst_is_earliest_not_largest(run):
    history = [
        *make_burst(1, revisions=14),
        *make_burst(3, editors=3),
        *make_burst(9, revisions=40),
        *make_burst(744),
    ]
    result = run("first_burst_per_page", edit_history=history)
    assert collect_tuples(result) == [("Page", august(3), august(9), 15, 3, 2)]


def test_threshold_sweep_counts_candidates_pages_and_events_per_rule(run):
    history = [
        *make_burst(0, revisions=10, editors=3),
        *make_burst(1, revisions=20),
        *make_burst(0, "B", 5, 1),
    ]
    labels = [
        label(1, august(0)),
        label(2, august(0)),
        label(3, august(1), verdict="NONE"),
    ]
    actual = collect_tuples(
        run("burst_threshold_sweep", edit_history=history, burst_labels=labels)
    )
    assert len(actual) == 24
    assert {row[:2]: row[2:] for row in actual if any(row[2:])} == {
        (5, 1): (3, 2, 1),
        **dict.fromkeys([(5, 2), (10, 1), (10, 2)], (2, 1, 1)),
        **dict.fromkeys([(5, 3), (10, 3)], (1, 1, 1)),
        **dict.fromkeys([(15, 1), (15, 2), (20, 1), (20, 2)], (1, 1, 0)),
    }


def test_join_coverage_uses_timestamp_from_first_feed_containing_revision(run):
    result = run(
        "feed_join_coverage",
        revisioncreate=[
            make_revision_create(1, live(2)),
            make_revision_create(1, live(1)),
            make_revision_create(2, live(1)),
        ],
        recenttags=[make_tag_change(1, live(0), []), make_tag_change(3, live(4), [])],
        recentchange=[
            make_recent_change(n, live(3), 0, 0) for n in (1, 2, 2, 3, 4, None)
        ],
    )
    expected = [
        (live(1), 2, 2, 1, 0, 0),
        (live(3), 0, 0, 0, 1, 0),
        (live(4), 0, 0, 0, 1, 1),
    ]
    assert collect_tuples(result) == expected


def test_tag_sets_track_removed_tags_and_distinguish_reverted_from_revert(run):
    events = [
        make_tag_change(
            1, live(), ["mw-reverted", None], prior_state_tags=["mobile edit"]
        )
    ] * 2
    events += [
        make_tag_change(2, live(), ["mw-undo", "Z", "mobile web edit"]),
        make_tag_change(2, live(1), None),
    ]
    assert collect_tuples(run("revision_tag_sets", recenttags=events)) == [
        (1, 1, ["mw-reverted"], ["mobile edit"], False, False, False, True),
        (2, 2, ["Z", "mobile web edit", "mw-undo"], [], True, False, True, False),
    ]


def test_hot_pages_count_distinct_revisions_in_lookback_window(run):
    events = [*make_hot_hour(0, 6, revisions=44), *make_hot_hour(100, 8) * 2]
    events += [
        *make_hot_hour(200, 22, revisions=40),
        make_revision_create(199, live(22), editor=None, page_id=7),
    ]
    result = run("live_hot_pages", revisioncreate=events)
    assert [row[:6] for row in collect_tuples(result)] == [
        (live(8), "Page", 1, 15, 2, True),
        (live(22), "Page", 7, 31, 2, False),
    ]


def test_backtest_excludes_events_arriving_after_run_time(run):
    events = [make_revision_create(98, live(5)), *make_hot_hour(0, 17)]
    events.append(make_revision_create(99, live(17), late=timedelta(hours=2)))
    result = run(
        "backtest_scheduled_runs", revisioncreate=events, model_trees=REV_COUNT_TREES
    )
    assert collect_tuples(
        result, "as_of", "rev_cnt_cur", "probability", "prediction"
    ) == [
        *((live(hour), 15, 0.25, 0) for hour in (18, 19)),
        *((live(hour), 16, 0.8, 1) for hour in (20, 21)),
    ]


def test_page_hot_during_warm_up_gets_features_after_warm_up(run):
    events = [
        *make_hot_hour(0, 8),
        *make_hot_hour(100, 12, revisions=21),
        *make_hot_hour(200, 13, revisions=18),
    ]
    assert run("live_features", revisioncreate=events).isEmpty()
    result = run("live_features_after_warm_up", revisioncreate=events)
    columns = ("event_timestamp", "count_1hr_slope", "roll_count_mean")
    assert collect_tuples(result, *columns) == [(live(13), -3, 9)]


def test_feature_drift_is_measured_in_training_standard_deviations(run):
    events = [make_revision_create(99, live(7)), *make_hot_hour(0, 15, revisions=35)]
    tables = make_labelled_bursts(("EVENT", 15), ("NONE", 25))
    actual = collect_tuples(run("live_feature_drift", revisioncreate=events, **tables))
    actual = {feature: stats for feature, *stats in actual}
    assert actual["rev_cnt_cur"] == [20, 5, 35, 3]
    assert actual["user_count_cur"] == [approx(log1p(2)), 0, approx(log1p(2)), None]


def test_model_can_split_on_ten_minute_peak_feature(run):
    history = [
        *make_burst(9, "Even"),
        *make_burst(9, "Peaked"),
        edit(august(9, 3), "Peaked", None),
    ]
    trees = [make_stump(1, "max_burst_cur", 10.0, 0.25, 0.8)]
    result = run("score_history_bursts", edit_history=history, model_trees=trees)
    assert collect_tuples(result, "page_title", "prediction") == [
        ("Even", 0),
        ("Peaked", 1),
    ]


def test_log_loss_weights_positive_class_by_three_and_stays_finite(run):
    tables = make_labelled_bursts(
        ("EVENT", 15), ("NONE", 20), ("NONE", 15), ("EVENT", 20)
    )
    result = run(
        "stored_model_log_loss",
        model_trees=[*REV_COUNT_TREES, make_leaf(2, 0.0, version=2)],
        **tables,
    )
    assert collect_tuples(result.drop("model_name")) == [
        (1, "test", 1, 1, approx(-3 * log(0.8))),
        (1, "train", 2, 1, approx((-3 * log(0.25) - log(0.2)) / 2)),
        (1, "val", 1, 0, approx(-log(0.75))),
        (2, "test", 1, 1, approx(-3 * log(1e-7))),
        (2, "train", 2, 1, approx(-1.5 * log(1e-7))),
        (2, "val", 1, 0, approx(1e-7)),
    ]


def test_decision_threshold_is_inclusive(run):
    tables = make_labelled_bursts(*[("EVENT", 15)] * 4, ("NONE", 15), ("EVENT", 20))
    assert collect_tuples(
        run("decision_threshold_sweep", model_trees=REV_COUNT_TREES, **tables)
    ) == [
        *(
            (percent, 1, 1, 0, 0, 0.5, 1, approx(2 / 3), 1)
            for percent in range(5, 30, 5)
        ),
        *((percent, 1, 0, 0, 1, 1, 1, 1, 0) for percent in range(30, 85, 5)),
        *((percent, 0, 0, 1, 1, 0, 0, 0, 0) for percent in range(85, 100, 5)),
    ]


def test_activity_panel_counts_distinct_editors_per_bin_within_month(run):
    history = [edit(august(742)), edit(august(743)), edit(august(743), editor="Bo")]
    history += [edit(august(744)), edit(august(743), "Other", None)]
    result = run(
        "activity_panel_by_width", edit_history=history, burst_labels=[label(1, None)]
    )
    assert result.count() == 1488 + 107 + 31
    columns = (
        "width_minutes",
        "bin_start",
        "rev_cnt",
        "user_cnt",
        "num_pages",
        "rev_vol",
    )
    assert collect_tuples(result.filter("rev_vol > 0"), *columns) == [
        (30, august(742), 1, 1, 1, 1),
        (30, august(743), 2, 2, 2, 3),
        (420, august(742), 3, 2, 2, 4),
        (1440, august(720), 3, 2, 2, 4),
    ]


def test_serving_excludes_bots_and_hours_before_lookback_but_includes_test_pages_and_tags(
    run,
):
    history = [
        *make_burst(0, "A", 50, 1),
        *make_burst(16, "A", revision_tags="mw-undo"),
        *make_burst(16, "B", 14),
    ]
    history += [edit(august(16), title, **BOT_EDITOR_FIELDS) for title in "AB"] + [
        edit(august(16), "Wiki")
    ]
    served, training_only = collect_tuples(
        run("training_serving_skew", edit_history=history, model_trees=REV_COUNT_TREES)
    )
    assert (training_only[1], *training_only[5:]) == ("B", False, None, None, None)
    assert (served[2:4], served[5], served[7:]) == ((0.8, 1), True, (0.25, 0))
    feature_pairs = dict(zip(FEATURES, zip(served[4], served[6])))
    assert (feature_pairs["rev_vol_cur"], feature_pairs["num_pages_cur"]) == (
        (31, 30),
        (2, 3),
    )
    assert feature_pairs["revert_revs_pct"] == (0, 1)
    weights = [(5 / 7) ** lag for lag in range(17)]
    expected_means = ((16 + 50 * weights[16]) / sum(weights), 15 / sum(weights[:16]))
    assert feature_pairs["ema_count_mean"] == approx(expected_means)
