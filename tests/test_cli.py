"""End-to-end tests for the CLI commands, the settings file, and resumable rebuilds."""

import json
import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from burstlens.cli import main
from burstlens.config import BurstRule
from burstlens.jobs import rebuild as rebuild_job
from burstlens.models.linear import LinearSvc
from burstlens.models.search import SearchSettings
from burstlens.models.store import Registry
from burstlens.models.trees import RandomForest
from burstlens.plans import inputs, labeling_sql, live_sql
from burstlens.settings import Settings
from burstlens.sources.dump import write_dump
from burstlens.sources.feature_table import FeatureTable
from burstlens.sources.feeds import RECENT_TAGS
from burstlens.sources.landing import LandingZone
from burstlens.sources.sheets import read_sheet, write_sheet
from burstlens.sources.tables import read_table
from burstlens.streaming import monitor
from burstlens.streaming.scoring import LookbackScorer
from tests.compare import run_sql
from tests.rows import (
    august,
    make_burst,
    dump_line,
    edit,
    make_df,
    label,
    payload,
    make_tag_change,
    collect_tuples,
)

SMALL_GRID = """
[random_forest]
max_depths = { first = 2, last = 3, count = 2, spacing = "linear" }
num_trees = [5]
search = { folds = 2 }
"""


def run(command):
    main(command.split())


def test_example_settings_file_matches_defaults():
    assert (
        Settings.load(Path(__file__).parents[1] / "settings.example.toml") == Settings()
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(f'width = "15min"\nrule.min_revs = 3\n{SMALL_GRID}')
    settings = Settings.load(path)
    forest = settings.family("random_forest")
    assert (settings.width, settings.rule) == (timedelta(minutes=15), BurstRule(3, 2))
    assert (forest.max_depths, forest.search.folds, forest.search.seed) == (
        (2, 3),
        2,
        4829,
    )
    path.write_text("neural_net.drop_out = 0.5")
    with pytest.raises(ValueError, match="drop_out"):
        Settings.load(path)


def test_worklist_matches_for_raw_dump_and_loaded_store(spark, odd_dir, folder):
    write_dump(read_table(spark, odd_dir, "dump_lines"), f"{folder}/dump", "bzip2")
    run(f"load-dump --files {folder}/dump --dump-date 2025-09 --out {folder}/store")
    worklists = []
    for source in ("dump", "store"):
        run(
            f"worklist --dump {folder}/{source} --width 7h --out {folder}/s --counts {folder}/c"
        )
        worklists.append(collect_tuples(read_sheet(spark, f"{folder}/s")))
    assert worklists[0] == worklists[1] != []


def test_end_to_end_registers_forest_and_publishes_items(
    spark, sample_dir, folder, capsys
):
    Path(folder, "small.toml").write_text(SMALL_GRID)
    write_sheet(inputs.sheet(spark, sample_dir), f"{folder}/sheet")
    messages = f"{sample_dir}/{{feed_messages.parquet}}"
    registry = f"{folder}/registry"
    run(f"""features --dump {sample_dir}/edit_history.parquet --labels {folder}/sheet
            --start 2025-08-01 --end 2025-09-01 --out {folder}/features""")
    run(
        f"""--settings {folder}/small.toml train random_forest --features {folder}/features
            --out {folder}/runs --register {registry}"""
    )
    run(f"runs --log {folder}/runs/log")
    assert re.search(r'random_forest.*"num_trees": 5}\|0\.\d', capsys.readouterr().out)
    run(
        f"listen --messages {messages} --landing {folder}/unused --fresh --now 2025-10-07T16:00"
    )

    zone = inputs.copy_landing_zone(spark, sample_dir)
    run(f"listen --messages {messages} --landing {zone.folder} --merge")
    run(f"purge --landing {zone.folder} --now 2025-10-07T01:00")
    run(
        f"""classify --landing {zone.folder} --registry {registry} --now 2025-10-07T02:00
            --summaries {sample_dir}/page_summaries.parquet --out {folder}/items.json"""
    )
    published = [
        item["url"] for item in json.loads(Path(folder, "items.json").read_text())
    ]
    expected = run_sql(sample_dir, live_sql.FEEDS_TO_PUBLISHED_ITEMS)["url"].to_pylist()
    assert published == sorted(expected)

    run(
        f"""--settings {folder}/small.toml release --dump {sample_dir}/edit_history.parquet
            --labels {folder}/sheet --start 2025-08-01 --end 2025-09-01 --registry {registry}
            --landing {zone.folder} --summaries {sample_dir}/page_summaries.parquet
            --now 2025-10-07T02:00 --out {folder}/release"""
    )
    assert len(json.loads(Path(folder, "release", "items.json").read_text())) == len(
        published
    )
    assert set(collect_tuples(Registry(spark, registry).trees(), "model_version")) == {
        (1,),
        (2,),
    }

    capsys.readouterr()
    run(f"superseded --table {zone.folder}/recenttags")
    superseded_dirs = capsys.readouterr().out.split()
    active_files = zone.table(RECENT_TAGS).read().inputFiles()
    assert superseded_dirs and not any(
        folder in path for folder in superseded_dirs for path in active_files
    )


def test_watch_and_score_read_raw_messages_without_landing_zone(spark, odd_dir, folder):
    messages = f"{odd_dir}/feed_messages.parquet"
    run(f"watch --messages {messages} --out {folder}/watch")
    run(f"export --table {folder}/watch/alerts --out {folder}/alerts")
    alerts = (
        monitor.Monitor(spark, f"{folder}/watch", []).table(monitor.alerts()).read()
    )
    assert (
        collect_tuples(spark.read.parquet(f"{folder}/alerts"))
        == collect_tuples(alerts)
        != []
    )
    run(
        f"score --messages {messages} --registry {folder}/no-models --out {folder}/score"
    )
    predictions = LookbackScorer(spark, f"{folder}/score", list).predictions()
    assert predictions.notes and predictions.read().isEmpty()


def test_exports_merged_dumps_counts_and_labels(spark, tmp_path, set_conf):
    def export_and_read(table):
        run(f"export --table {tmp_path}/{table} --out {tmp_path}/exported/{table}")
        return spark.read.parquet(f"{tmp_path}/exported/{table}")

    # Force many input splits: deduplication keeps the last line only if line order is preserved.
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = (
        dump_line(edit(august(), f"Title {99 - n}", revision_id=1)) for n in range(50)
    )
    (tmp_path / "dump.tsv").write_text("\n".join(lines))
    for command in ("merge-dump --files", "extend-counts --dump"):
        run(f"{command} {tmp_path}/dump.tsv --dump-date 2025-09 --out {tmp_path}")
    assert collect_tuples(export_and_read("revisions"), "page_title") == [("Title 50",)]
    assert export_and_read("counts").count() == 50

    write_sheet(
        make_df(spark, "burst_labels", [label(1, august())]), f"{tmp_path}/sheet"
    )
    run(f"merge-labels --labels {tmp_path}/sheet --version 4 --out {tmp_path}/labels")
    assert collect_tuples(export_and_read("labels"), "sheet_version", "label") == [
        (4, "EVENT")
    ]


def test_new_dump_extraction_label_relinking_and_feature_extension(spark, tmp_path):
    for name, events in {
        "old": make_burst(9),
        "new": make_burst(30, "Renamed"),
    }.items():
        (tmp_path / f"{name}.tsv").write_text("\n".join(map(dump_line, events)))
    label_rows = [label(1, august(9), page_id=1), label(2, august(30), page_id=1)]
    write_sheet(make_df(spark, "burst_labels", label_rows), f"{tmp_path}/sheet")
    old = f"{tmp_path}/old.tsv"
    new = f"{tmp_path}/new.tsv"
    labels = f"--labels {tmp_path}/sheet"
    period = "--start 2025-08-01 --end 2025-08-03"

    run(
        f"extract --files {new} --dump-date 09 --columns page_title --out {tmp_path}/titles"
    )
    assert set(collect_tuples(spark.read.parquet(f"{tmp_path}/titles"))) == {
        ("09", "Renamed")
    }
    run(f"features --dump {old} {labels} {period} --out {tmp_path}/table")
    run(f"relink --dump {old} {new} {labels} --out {tmp_path}/sheet")
    run(
        f"extend-features --dump {old} --added {new} {labels} {period} --features {tmp_path}/table"
    )
    table = FeatureTable.load(spark, f"{tmp_path}/table")
    assert collect_tuples(table.rows, "label_id", "page_title") == [
        (1, "Page"),
        (2, "Renamed"),
    ]
    run(f"panel --dump {old} {labels} --width 24h {period} --out {tmp_path}/panel")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/panel"), "rev_cnt") == [
        (0,),
        (15,),
    ]


def test_listen_ingests_feeds_from_json_lines(spark, tmp_path):
    (tmp_path / "raw" / "recenttags").mkdir(parents=True)
    event = payload("recenttags", make_tag_change(7, august(), ["é"]))
    (tmp_path / "raw" / "recenttags" / "1.jsonl").write_text(f"{event}\n:ok\n{event}\n")
    run(
        f"listen --messages {tmp_path}/raw --lines --landing {tmp_path}/landing --merge"
    )
    ingested_df = LandingZone(spark, f"{tmp_path}/landing").table(RECENT_TAGS).read()
    assert collect_tuples(ingested_df, "rev_id", "tags") == [(7, ["é"])]
    run(f"""listen --messages {tmp_path}/raw --lines --landing {tmp_path}/own
            --feeds recenttags --keep rev_id>7""")
    assert LandingZone(spark, f"{tmp_path}/own").table(RECENT_TAGS).read().isEmpty()


def test_query_writes_result_as_parquet(spark, odd_dir, folder):
    run(f"query validate_labels --data {odd_dir} --out {folder}/result")
    expected = run_sql(odd_dir, labeling_sql.VALIDATE_LABELS).num_rows
    assert spark.read.parquet(f"{folder}/result").count() == expected


def test_rebuild_reruns_only_interrupted_or_changed_stages(
    spark, odd_dir, folder, monkeypatch
):
    stage_mocks = {}
    for name in ("write_worklist", "write_feature_table", "_train"):
        stage_mocks[name] = Mock(wraps=getattr(rebuild_job, name))
        monkeypatch.setattr(rebuild_job, name, stage_mocks[name])
    revisions = inputs.load_all_revisions(spark, odd_dir)
    sheet = inputs.sheet(spark, odd_dir)
    settings = Settings(families=[LinearSvc(c=(0.001,))])

    def run_rebuild(labels=sheet, settings=settings):
        result = rebuild_job.rebuild(
            revisions, sheet, labels, inputs.MONTH, folder, settings
        )
        return collect_tuples(result), [
            stage.call_count for stage in stage_mocks.values()
        ]

    stage_mocks["_train"].side_effect = KeyboardInterrupt
    with pytest.raises(KeyboardInterrupt):
        run_rebuild()
    stage_mocks["_train"].side_effect = None
    comparison, call_counts = run_rebuild()
    assert len(comparison) == 1 and call_counts == [1, 1, 2]
    assert run_rebuild(sheet.repartition(3)) == (comparison, [1, 1, 2])
    assert run_rebuild(settings=replace(settings, rule=BurstRule(5, 1))) == (
        comparison,
        [2, 1, 2],
    )
    assert run_rebuild(sheet.filter("label_id > 9"))[1] == [3, 2, 3]


def test_rebuild_model_registration_is_idempotent(spark, odd_dir, folder):
    revisions = inputs.load_all_revisions(spark, odd_dir)
    sheet = inputs.sheet(spark, odd_dir)
    settings = Settings(families=[RandomForest((2,), (3,), SearchSettings(folds=2))])
    registry = Registry(spark, f"{folder}/registry")
    for _ in range(2):
        rebuild_job.rebuild(
            revisions, sheet, sheet, inputs.MONTH, folder, settings, "09", registry
        )
    assert collect_tuples(registry.trees(), "model_version") == [(1,)] * 3
