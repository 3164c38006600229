"""Tests for batch jobs that maintain tables: idempotency, order independence and crash recovery."""

import json
from pathlib import Path

import pytest

from burstlens.config import Period
from burstlens.jobs.dumps import (
    CountStore,
    DumpStore,
    Extract,
    LoadReport,
    RevisionTable,
)
from burstlens.jobs.features import extend_feature_table, write_feature_table
from burstlens.jobs.labeling import LabelTable, repair_sheet, write_worklist
from burstlens.jobs.live import classify_and_publish, purge
from burstlens.operators import bursts
from burstlens.sources.csv import read_csv
from burstlens.sources.dump import parse_lines
from burstlens.sources.feature_table import FeatureTable
from burstlens.sources.feeds import RECENT_CHANGE, REVISION_CREATE
from burstlens.sources.landing import LandingZone
from burstlens.sources.sheets import read_sheet
from tests import rows
from tests.failures import stopped_after_commit_to
from tests.rows import (
    august,
    make_burst,
    dump_line,
    edit,
    make_df,
    label,
    live,
    collect_tuples,
)


@pytest.fixture
def dump(spark):
    def parse_dump(*lines):
        numbered_lines = [(n, None, "dump.tsv", text) for n, text in enumerate(lines)]
        return parse_lines(make_df(spark, "dump_lines", numbered_lines))

    return parse_dump


def make_line(revision_id, title="Page", **raw_fields):
    return dump_line(edit(august(), title, revision_id=revision_id), **raw_fields)


def test_reloading_dump_overwrites_only_that_dump(spark, folder, dump):
    store = DumpStore(spark, folder)
    # These malformed lines are synthetic.
    bad_timestamp_line = make_line(2, event_timestamp="unknown")
    extra_field_line = make_line(3) + "\t"
    report = store.load(
        dump(
            make_line(1),
            bad_timestamp_line,
            extra_field_line,
            make_line(4, "Sandbox"),
            "",
        ),
        "2025-09",
    )
    assert report == LoadReport(kept=2, quarantined=2, ragged=2)
    assert collect_tuples(
        store.damaged_lines(), "file_name", "line_id", "outcome", "line_text"
    ) == [
        ("dump.tsv", 1, "bad_timestamp", bad_timestamp_line),
        ("dump.tsv", 2, "kept", extra_field_line),
        ("dump.tsv", 4, "blank", ""),
    ]

    store.load(dump(make_line(1)), "2025-10")
    store.load(dump(make_line(5)), "2025-09")
    assert collect_tuples(store.revisions(), "dump_date", "revision_id") == [
        ("2025-09", 5),
        ("2025-10", 1),
    ]
    assert store.damaged_lines().isEmpty()
    assert store.load(dump(), "2025-09") == LoadReport(0, 0, 0)


def test_loaded_dump_preserves_comments_and_bot_flags(spark, folder, dump):
    store = DumpStore(spark, folder)
    events = make_burst(0, event_comment="hi")
    events[0]["event_user_is_bot_by_historical"] = "name"
    store.load(dump(*map(dump_line, events)), "2025-09")
    assert set(collect_tuples(store.revisions(), "event_comment")) == {("hi",)}
    assert collect_tuples(
        bursts.compare_without_bots(store.revisions()), "human_rev_cnt"
    ) == [(14,)]


def test_extract_selects_entity_columns_titles_and_inclusive_time_range(
    spark, tmp_path
):
    events = [
        edit(august(hour), title)
        for hour in range(4)
        for title in ("A", "B", "Sandbox")
    ]
    events += [
        edit(august(), None, event_entity="user", page_namespace=None, user_id="7")
    ]
    (tmp_path / "dump.tsv").write_text("\n".join([*map(dump_line, events), "cut off"]))

    def run_extract(*spec_args):
        output_path = f"{tmp_path}/{spec_args[0]}"
        report = Extract(*spec_args).write(
            spark, {"09": f"{tmp_path}/dump.tsv"}, output_path
        )
        assert report == LoadReport(
            spark.read.parquet(output_path).count(), quarantined=1, ragged=1
        )
        return spark.read.parquet(output_path)

    revisions_df = run_extract(
        "revision", ["event_timestamp"], {"A", "Sandbox"}, august(1), august(2)
    )
    assert collect_tuples(revisions_df) == [("09", august(1)), ("09", august(2))]
    assert collect_tuples(run_extract("user", ["user_id"])) == [("09", "7")]
    pages_df = run_extract("page", ["page_id"])
    assert (pages_df.dtypes, pages_df.count()) == (
        [("dump_date", "string"), ("page_id", "bigint")],
        0,
    )
    with pytest.raises(ValueError, match="page_name"):
        Extract("page", ["page_name"])


@pytest.mark.parametrize("order", [("09", "10", "10"), ("10", "09")])
def test_dump_merge_is_order_independent(spark, folder, dump, order):
    dumps = {
        "09": dump(make_line(1, "Old"), make_line(2, "Dropped")),
        "10": dump(
            make_line(1, "Interim"),
            make_line(1, None),
            make_line(3, "New"),
            make_line(None),
            make_line(4)[:50],
        ),
    }
    with stopped_after_commit_to("quarantine"):
        RevisionTable(spark, folder).merge(dumps["10"], "10")
    table = RevisionTable(spark, folder)
    for dump_date in order:
        table.merge(dumps[dump_date], dump_date)
    actual = collect_tuples(
        table.revisions(), "revision_id", "first_dump_date", "dump_date", "page_title"
    )
    assert actual == [
        (1, "09", "10", None),
        (2, "09", "09", "Dropped"),
        (3, "10", "10", "New"),
    ]
    assert collect_tuples(table.quarantined_lines(), "line_text") == [
        (make_line(4)[:50],),
        (make_line(None),),
    ]


def test_count_store_applies_loads_exactly_once_and_counts_distinct_editors(
    spark, folder
):
    old_batch = make_df(
        spark, "edit_history", [edit(august(0)), edit(august(1)), edit(august(400))]
    )
    new_batch = [
        edit(august(1)),
        edit(august(1), editor="Bo"),
        edit(august(2), editor=None),
    ]
    new_batch = make_df(spark, "edit_history", new_batch)
    CountStore(spark, folder).extend(old_batch, "old")
    with stopped_after_commit_to("tallies"):
        CountStore(spark, folder).extend(new_batch, "new")
    for _ in range(2):
        CountStore(spark, folder).extend(new_batch, "new")
    assert collect_tuples(CountStore(spark, folder).counts().drop("page_title")) == [
        (august(0), 1, 1, "unchanged"),
        (august(1), 3, 2, "updated"),
        (august(2), 1, 0, "inserted"),
        (august(400), 1, 1, "unchanged"),
    ]


@pytest.mark.parametrize("order", [(1, 2, 3, 3), (3, 1, 2, 1)])
def test_label_sheet_merge_is_order_independent(spark, folder, order):
    labels_by_version = {1: "NONE", 2: "EVENT", 3: "EVNET"}
    table = LabelTable(spark, folder)
    for version in order:
        labels = [
            label(version, august(), verdict=labels_by_version[version], sheet=version)
        ]
        table.merge(make_df(spark, "burst_labels", labels))
    actual = collect_tuples(
        table.verdicts(), "first_version", "sheet_version", "label", "disputed"
    )
    assert actual == [(1, 2, "EVENT", True)]


def test_written_worklist_can_be_reused_as_previous_sheet(spark, folder):
    output_paths = (f"{folder}/sheet", f"{folder}/counts")
    previous_labels_df = make_df(
        spark, "burst_labels", [label(1, august(9)), label(2, august(3), "Gone")]
    )
    write_worklist(
        make_df(spark, "edit_history", make_burst(9)), previous_labels_df, *output_paths
    )
    extended_history_df = make_df(
        spark, "edit_history", [*make_burst(8), *make_burst(9), edit(august())]
    )
    write_worklist(
        extended_history_df, read_sheet(spark, output_paths[0]), *output_paths
    )
    labels = collect_tuples(
        read_sheet(spark, output_paths[0]), "label_id", "event_timestamp", "label"
    )
    assert [row[1:] for row in labels] == [(august(8), None), (august(9), "EVENT")]
    assert read_csv(spark, output_paths[1], {}, ["revision_count"]).count() == 3


def test_unused_labels_are_reported_alongside_feature_table(spark, folder):
    labels = [
        label(1, august(9)),
        label(2, august(10)),
        label(3, august(9), verdict="event"),
    ]
    inputs = make_df(spark, "edit_history", make_burst(9)), make_df(
        spark, "burst_labels", labels
    )
    table = write_feature_table(*inputs, Period.month(2025, 8), folder)
    assert collect_tuples(table.rows, "label_id", "target") == [(1, 1)]
    unused_df = read_csv(spark, f"{folder}/unused_labels", {"label_id": "int"}, [])
    assert collect_tuples(unused_df, "label_id", "status") == [
        (2, "no_revisions"),
        (3, "typo"),
    ]


def test_incremental_feature_table_update_matches_full_rebuild(spark, folder):
    old_edits = [
        *make_burst(9, "A"),
        *make_burst(12, "A"),
        *make_burst(10, "B"),
        *make_burst(20, "C"),
    ]
    new_edits = [edit(august(10), "A"), *make_burst(750, "C")]
    keys = [(9, "A"), (12, "A"), (10, "B"), (20, "C"), (750, "C")]
    labels_df = make_df(
        spark, "burst_labels", [label(n, august(n), title) for n, title in keys]
    )
    old_edits = make_df(spark, "edit_history", old_edits)
    new_edits = make_df(spark, "edit_history", new_edits)
    new_period = Period(august(), august(1000))

    before = collect_tuples(
        write_feature_table(
            old_edits, labels_df, Period.month(2025, 8), f"{folder}/a"
        ).rows
    )
    expected = collect_tuples(
        write_feature_table(
            old_edits.union(new_edits), labels_df, new_period, f"{folder}/b"
        ).rows
    )
    for _ in range(2):
        extend_feature_table(old_edits, new_edits, labels_df, new_period, f"{folder}/a")
        assert collect_tuples(FeatureTable.load(spark, f"{folder}/a").rows) == expected
    assert [row[0] for row in expected if row not in before] == [10, 12, 750]


def test_repair_sheet_relinks_renamed_pages_and_is_idempotent(spark, folder):
    events = [edit(august(0, 5), "Later", revision_id=1), edit(august(0, 1), None)]
    events += [
        edit(august(0, 2), "New", revision_id=None),
        edit(august(0, 2), "A", revision_id=0),
    ]
    revisions_df = make_df(spark, "edit_history", events)
    labels = [
        label(1, august(), "Later", page_id=1),
        label(2, august(), "Old", page_id=1),
        label(3, august(), None, page_id=1),
        label(4, august(), "Old"),
        label(5, august(0, 2), "New", page_id=1),
    ]
    repaired_df = repair_sheet(
        make_df(spark, "burst_labels", labels), revisions_df, folder
    )
    assert collect_tuples(repaired_df, "label_id", "page_title", "status") == [
        (1, "Later", "matched"),
        (2, "New", "relinked"),
        (3, "New", "relinked"),
        (4, "Old", "lost"),
        (5, "New", "lost"),
    ]
    rerun_df = repair_sheet(read_sheet(spark, folder), revisions_df, folder)
    assert collect_tuples(rerun_df, "status") == [("lost",)] * 2 + [("matched",)] * 3


def test_interrupted_purge_completes_on_rerun(spark, folder):
    zone = LandingZone(spark, folder)
    times = [live(1), live(6, 29), live(6, 30), live(23)]
    create_events = [rows.make_revision_create(n, time) for n, time in enumerate(times)]
    change_events = [
        rows.make_recent_change(n, time, 1, 2) for n, time in enumerate(times)
    ]
    feeds = {REVISION_CREATE: create_events, RECENT_CHANGE: change_events}
    zone.import_rows(
        {feed: make_df(spark, feed.name, events) for feed, events in feeds.items()}
    )
    with stopped_after_commit_to("recentchange"):
        purge(zone, live(18))
    assert zone.table(RECENT_CHANGE).read().count() == 3
    purge(zone, live(18))
    expected_report = [
        ("recentchange", 1, 2),
        ("recenttags", 0, 0),
        ("revisioncreate", 1, 2),
    ]
    assert collect_tuples(purge(zone, live(22, 30))) == expected_report
    assert collect_tuples(purge(zone, live(22, 30)), "deleted_rows") == [(0,)] * 3
    assert collect_tuples(zone.table(REVISION_CREATE).read(), "rev_id") == [(2,), (3,)]


def test_live_run_publishes_both_classes_or_empty_array_without_hot_pages(
    spark, folder
):
    zone = LandingZone(spark, f"{folder}/landing")
    path = Path(folder, "items.json")
    events = rows.make_hot_hour(0, 7, "Too early") + rows.make_hot_hour(100, 12, "Calm")
    events += rows.make_hot_hour(200, 13, "Big & new", revisions=30)
    zone.import_rows({REVISION_CREATE: make_df(spark, "revisioncreate", events)})
    trees_df = make_df(
        spark, "model_trees", [rows.make_stump(1, "rev_cnt_cur", 20.0, 0.1, 0.9)]
    )
    summaries_df = make_df(
        spark, "page_summaries", [{"page_title": "Calm", "title": "Calm waters"}]
    )

    classify_and_publish(zone, trees_df, summaries_df, live(22), str(path))
    positive_item, negative_item = json.loads(path.read_text())
    assert (positive_item["prediction"], positive_item["url"]) == (
        1,
        "https://en.wiki.example/wiki/Big & new",
    )
    assert negative_item == {
        "prediction": 0,
        "title": "Calm waters",
        "description": None,
        "url": "https://en.wiki.example/wiki/Calm",
        "event_timestamp": "2025-10-06 12:00:00+00:00",
    }
    classify_and_publish(zone, trees_df, summaries_df, live(48), str(path))
    assert json.loads(path.read_text()) == []
