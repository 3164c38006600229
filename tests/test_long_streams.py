"""Replay a week of events to test batching-independent output and bounded write amplification."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from burstlens.config import BurstRule
from burstlens.session import run_concurrently, materialize
from burstlens.sources.feeds import FEEDS, REVISION_CREATE
from burstlens.streaming import monitor
from burstlens.streaming.matching import FeedJoiner
from burstlens.streaming.replay import replay
from tests.rows import (
    make_recent_change,
    make_revision_create,
    make_df,
    live,
    make_tag_change,
    collect_tuples,
)

IN_ORDER = "meta_dt"
SCRAMBLED = "pmod(xxhash64(meta_id), 1000)"
REPLAY_CASES = [
    (IN_ORDER, 20),
    (SCRAMBLED, 20),
    (IN_ORDER, 2),
    (SCRAMBLED, 2),
    (IN_ORDER, 1),
]
HORIZON = timedelta(hours=16)
TRAFFIC = monitor.hot_pages(BurstRule(3, 2))


@pytest.fixture(scope="module")
def week():
    """Generate 30 revisions every eight hours, with late events and duplicates days apart."""
    rng, events = Random(3), defaultdict(list)
    for rev_id in range(630):
        time = live(rev_id // 30 * 8, rng.randrange(60))
        delay = timedelta(hours=rng.choice([0] * 6 + [9, 17]))
        timestamps = [time, *[live(rng.randrange(21) * 8, 0, 1)] * (rev_id % 9 == 0)]
        for ts in timestamps:
            page = rng.choice("ABCDE")
            editor = rng.choice(["Ann", "Bo", None])
            events["revisioncreate"].append(
                make_revision_create(rev_id, ts, page, editor, delay)
            )
        events["recenttags"].append(
            make_tag_change(rev_id, time, ["a"], late=rng.randrange(3) * HORIZON)
        )
        events["recentchange"].append(make_recent_change(rev_id, time, 0, rev_id))
    return events


@pytest.fixture(scope="module")
def counted(week):
    """Return the earliest event within the allowed lateness for each revision."""
    on_time = (
        e
        for e in week["revisioncreate"]
        if e["meta_dt"] - e["rev_timestamp"] <= HORIZON
    )
    latest_first = sorted(
        on_time, key=lambda e: (e["meta_dt"], e["meta_id"]), reverse=True
    )
    return {event["rev_id"]: event for event in latest_first}


@pytest.fixture(scope="module")
def runs(spark, week, tmp_path_factory):
    """Run each job for each replay case.

    Return the final rows and the cumulative input and written row counts after each batch.
    """
    feed_dfs = {
        feed: materialize(make_df(spark, feed.name, week[feed.name])) for feed in FEEDS
    }

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    def run_case(case):
        job_name, order_expr, num_batches = case
        folder = Path(tmp_path_factory.getbasetemp(), f"week-{hash(case)}")
        totals = [(0, 0)]
        monitor_job = monitor.Monitor(spark, f"{folder}/job", [TRAFFIC])
        joiner = FeedJoiner(spark, f"{folder}/job")

        def run_query(*streams):
            feeds = dict(zip(FEEDS, streams))
            query = (
                monitor_job.start(*streams)
                if job_name == "monitor"
                else joiner.start(feeds)
            )
            query.awaitTermination()
            totals.append(
                [count_rows(folder.glob(f"{n}/**/*.parquet")) for n in ("inbox", "job")]
            )
            return query

        feeds = [REVISION_CREATE] if job_name == "monitor" else FEEDS
        replay(
            [feed_dfs[feed] for feed in feeds],
            run_query,
            f"{folder}/inbox",
            order_expr,
            num_batches,
        )
        table = (
            monitor_job.table(TRAFFIC) if job_name == "monitor" else joiner.revisions()
        )
        return collect_tuples(table.read()), totals

    cases = [
        (job_name, *params)
        for params in REPLAY_CASES
        for job_name in ("monitor", "matcher")
    ]
    return dict(zip(cases, run_concurrently(spark, run_case, cases, 6)))


@pytest.mark.parametrize("cut", REPLAY_CASES, ids=str)
def test_hot_pages_use_earliest_event_per_revision(runs, counted, cut):
    editor_counts = defaultdict(Counter)
    for event in counted.values():
        hour = event["rev_timestamp"].replace(minute=0, second=0)
        editor_counts[hour, event["page_title"]][event["performer_user_text"]] += 1
    traffic = [
        (*key, counts.total(), len(counts.keys() - {None}))
        for key, counts in editor_counts.items()
    ]
    assert runs["monitor", *cut][0] == sorted(
        row for row in traffic if row[2] >= 3 and row[3] >= 2
    )


@pytest.mark.parametrize("cut", REPLAY_CASES, ids=str)
def test_revisions_join_only_events_within_horizon(runs, week, counted, cut):
    def build_expected_row(rev_id, event):
        time = event["rev_timestamp"]
        has_tag, has_size = (
            abs(week[feed][rev_id]["meta_dt"] - time) <= HORIZON
            for feed in ("recenttags", "recentchange")
        )
        joined_fields = (["a"] * has_tag, False, rev_id if has_size else None)
        return (
            rev_id,
            time,
            event["page_title"],
            event["performer_user_text"],
            *joined_fields,
        )

    assert runs["matcher", *cut][0] == [
        build_expected_row(*item) for item in sorted(counted.items())
    ]


@pytest.mark.parametrize("job_name", ["monitor", "matcher"])
@pytest.mark.parametrize("clock", [IN_ORDER, SCRAMBLED])
def test_write_amplification_does_not_grow_with_state_size(runs, job_name, clock):
    _, totals = runs[job_name, clock, 20]
    write_ratios = sorted(
        (b[1] - a[1]) / (b[0] - a[0]) for a, b in pairwise(totals) if b[0] > a[0]
    )
    # Each event is written to at most three tables. Only the few compaction batches write more.
    assert len(write_ratios) >= 19 and write_ratios[-5] <= 3
    assert totals[-1][1] <= 4 * totals[-1][0]
