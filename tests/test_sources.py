"""Tests for readers and writers. Malformed lines and payloads are synthetic test data."""

import bz2
import csv
import json
import random
from pathlib import Path

import pytest

from burstlens.sources.csv import write_csv
from burstlens.sources.dump import read_dump, write_dump
from burstlens.sources.feature_table import FeatureTable
from burstlens.sources.feeds import RECENT_CHANGE, RECENT_TAGS, REVISION_CREATE, decode
from burstlens.sources.items import publish_items
from burstlens.sources.schemas import PAGE_SUMMARIES
from burstlens.sources.sheets import read_sheet, write_sheet
from tests import rows
from tests.rows import (
    august,
    dump_line,
    edit,
    make_df,
    label,
    live,
    make_message,
    collect_tuples,
)

CLASS_HEADER = "EVENT, EDIT_WAR, VANDALISM, NONE, MOVED_OR_DELETED"


def read_csv_records(folder):
    part_files = sorted(Path(folder).glob("*.csv"))
    return [
        row
        for part in part_files
        for row in csv.reader(part.open(encoding="utf-8", newline=""))
    ]


def test_plain_and_bzip2_dumps_keep_titles_verbatim_and_flag_ragged_lines(
    spark, tmp_path
):
    valid_line, quoted_line = (
        dump_line(edit(august(), title)) for title in ("NaN", '"Q"_\\')
    )
    (tmp_path / "a.tsv").write_text(f"{valid_line}\n{valid_line}\textra\n")
    (tmp_path / "b.tsv.bz2").write_bytes(
        bz2.compress(f"{quoted_line.rstrip()}\n\n".encode())
    )
    events_df = read_dump(spark, [str(path) for path in tmp_path.iterdir()])
    expected = [(None, True), ('"Q"_\\', True), ("NaN", False), ("NaN", True)]
    assert collect_tuples(events_df, "page_title", "ragged") == expected


def test_dump_lines_round_trip_through_bzip2(spark, folder):
    lines = [("",), ("a\rb",), (dump_line(edit(august(), "😀")),)]
    write_dump(
        make_df(spark, {"line_text": "string"}, lines), f"{folder}/dump", "bzip2"
    )
    assert collect_tuples(read_dump(spark, f"{folder}/dump"), "line_text") == lines


def test_write_sheet_produces_standard_csv(spark, folder):
    comment = ' say "no",\r\nthen \\ '
    sheet_df = make_df(
        spark, "burst_labels", [label(7, august(5), label_comment=comment)]
    )
    write_sheet(sheet_df.drop("sheet_version"), folder)
    assert read_csv_records(folder) == [
        [
            "",
            "event_timestamp",
            "page_title",
            "page_id",
            CLASS_HEADER,
            "SECOND_CLASS",
            "COMMENT",
        ],
        ["7", "2025-08-01 05:00:00.000000", "Page", "", "EVENT", "", comment],
    ]


def test_read_sheet_maps_spreadsheet_export_columns_by_header(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(
            ["", "page_title", "revision_count", "event_timestamp", CLASS_HEADER]
        )
        writer.writerow([3, "NA", 20, "2025-08-01 05:00:00", "NONE"])
    assert collect_tuples(read_sheet(spark, str(path))) == [
        (3, august(5), "NA", None, "NONE", None, None)
    ]


def test_sheet_can_be_edited_in_place(spark, tmp_path):
    write_sheet(
        make_df(spark, "burst_labels", [label(7, august(), verdict="?")]), str(tmp_path)
    )
    (part_file,) = tmp_path.glob("part-*.csv")
    part_file.write_text(part_file.read_text().replace("?", "NONE"))
    assert collect_tuples(read_sheet(spark, str(tmp_path)), "label") == [("NONE",)]


def test_read_sheet_rejects_missing_class_column(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(",event_timestamp,page_title,label\n")
    with pytest.raises(ValueError, match="EDIT_WAR"):
        read_sheet(spark, str(tmp_path / "sheet.csv"))


def test_write_csv_replaces_output_and_archives_previous_version(spark, tmp_path):
    for n in (1, 2):
        write_csv(make_df(spark, {"n": "int"}, [(n,)]), f"{tmp_path}/out/")
    for path in ("out", "out/*"):
        assert collect_tuples(spark.read.csv(f"{tmp_path}/{path}", header=True)) == [
            ("2",)
        ]
    (archived_dir,) = (tmp_path / "out.editions").iterdir()
    assert read_csv_records(archived_dir) == [["n"], ["1"]]


def test_write_csv_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))


def test_feature_order_follows_the_manifest_and_missing_columns_are_rejected(
    spark, folder
):
    schema = {"page_title": "string", "a": "double", "target": "int", "b": "boolean"}
    features_df = make_df(spark, schema, [("", 0.1 + 0.2, 1, True)])
    FeatureTable(features_df, ("b", "a")).save(folder)
    assert collect_tuples(FeatureTable.load(spark, folder).vectors()) == [
        ("", 1, [1.0, 0.1 + 0.2])
    ]
    manifest = json.loads(Path(folder, "manifest.json").read_text())
    assert [entry["role"] for entry in manifest] == ["key", "endog", "exog", "exog"]
    write_csv(features_df.drop("a"), f"{folder}/rows")
    with pytest.raises(ValueError, match="'a'"):
        FeatureTable.load(spark, folder)


def test_publish_items_overwrites_output_with_single_json_array(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    schema = {
        "prediction": "int",
        "url": "string",
        "event_timestamp": "string",
        **PAGE_SUMMARIES,
    }
    base_item = {
        "prediction": 1,
        "title": "é\n,]",
        "description": None,
        "event_timestamp": "then",
    }
    items = [{**base_item, "url": f"u{n}"} for n in range(6)]
    items[2]["thumbnail"] = {
        "mimetype": "image/png",
        "width": 60,
        "height": None,
        "url": "//x",
    }
    for published in (items, []):
        publish_items(
            make_df(spark, schema, published).repartition(3), f"{tmp_path}/items.json"
        )
        assert json.loads((tmp_path / "items.json").read_text()) == published


@pytest.mark.parametrize(
    ("feed", "event", "outcome"),
    [
        (RECENT_CHANGE, rows.make_recent_change(1, live(), 1, 2), "kept"),
        (
            RECENT_CHANGE,
            rows.make_recent_change(1, live(), 1, 2, bot=True, type="log"),
            "bot",
        ),
        (
            RECENT_CHANGE,
            rows.make_recent_change(1, live(), 1, 2, type=None),
            "other_type",
        ),
        (REVISION_CREATE, {"meta_domain": rows.DOMAIN, "page_namespace": 0}, "kept"),
        (REVISION_CREATE, rows.make_revision_create(1, live(), rev_len="long"), "kept"),
        (REVISION_CREATE, {"meta_domain": rows.DOMAIN}, "other_namespace"),
        (
            RECENT_TAGS,
            rows.make_tag_change(1, live(), [], performer={"user_is_bot": True}),
            "kept",
        ),
        (RECENT_TAGS, {}, "other_domain"),
    ],
)
def test_first_matching_rule_determines_decode_outcome(spark, feed, event, outcome):
    messages_df = make_df(spark, "feed_messages", [make_message(1, feed.name, event)])
    assert collect_tuples(decode(messages_df, feed), "outcome") == [(outcome,)]


def test_payload_is_valid_iff_it_is_a_single_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    valid_json = rows.payload(
        "recenttags", rows.make_tag_change(1, live(), ["a"], extra={"list": [1, True]})
    )
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    payloads += [
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        f" {valid_json}\n",
        "null",
    ]
    suffixes = (
        '],"x":[',
        '],"closed":true} junk',
        ',"closed":true} junk',
        f'],"events":[{valid_json}',
    )
    payloads += [valid_json + suffix for suffix in (*suffixes, ',"x":1', ',"x"')]
    rng = random.Random(5)
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        payloads.append(
            valid_json[:pos]
            + rng.choice('{}[]",:x1 \\')
            + valid_json[pos + rng.randrange(2) :]
        )
    messages = [make_message(n, "recenttags", text) for n, text in enumerate(payloads)]
    decoded_df = decode(make_df(spark, "feed_messages", messages), RECENT_TAGS)
    accepted = [
        payloads[n]
        for (n,) in collect_tuples(
            decoded_df.filter("outcome != 'invalid'"), "message_id"
        )
    ]
    assert accepted == list(filter(is_json_object, payloads))
