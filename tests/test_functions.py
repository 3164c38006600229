import json
import math
from datetime import UTC, datetime

import pytest

from burstlens.functions import flags, text, time
from burstlens.functions.stats import entropy
from tests.rows import august, make_df, collect_tuples


def apply(spark, data_type, values, column_fn):
    df = make_df(spark, {"n": "int", "x": data_type}, enumerate(values))
    return [
        result
        for _, result in collect_tuples(df.select("n", column_fn("x").alias("result")))
    ]


def test_is_junk_title_matches_only_exact_test_page_titles(spark):
    junk = ["Sandbox", "A/sandbox", "Wiki", "Undefined/junk"]
    valid = ["Wikis", "A/Sandbox", None]
    assert (
        apply(spark, "string", junk + valid, flags.is_junk_title)
        == [True] * 4 + [False] * 3
    )


def test_is_revert_distinguishes_reverts_from_reverted_edits(spark):
    tags = [
        ["x", "mw-undo"],
        [None, "mw-rollback"],
        ["mw-reverted"],
        ["mw-", "undo"],
        [],
        None,
    ]
    assert (
        apply(spark, "array<string>", tags, flags.is_revert) == [True] * 2 + [False] * 4
    )


def test_mobile_flags_accept_string_tags(spark):
    tags = ["advanced mobile edit", "mobile web edit", "mobile,edit", None]
    assert apply(spark, "string", tags, flags.is_mobile) == [True, False, False, False]
    assert apply(spark, "string", tags, flags.is_mobile_web) == [
        False,
        True,
        False,
        False,
    ]


def test_account_with_null_groups_is_not_permanent(spark):
    groups = [[], [None], ["templateeditor"], ["*", "temp"], None]
    assert apply(spark, "array<string>", groups, flags.is_permanent_account) == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_integers_and_booleans_are_parsed_strictly(spark):
    int_strings = ["-7", "007", "+7", " 7", "7.0", "7\n", "9" * 19, ""]
    assert (
        apply(spark, "string", int_strings, text.parse_integer) == [-7, 7] + [None] * 6
    )
    bool_strings = ["true", "false", "True", "1"]
    assert apply(spark, "string", bool_strings, text.parse_boolean) == [
        True,
        False,
        None,
        None,
    ]


def test_invalid_timestamps_parse_to_null(spark):
    dump = [
        "2025-08-01 00:00:01.5",
        "2025-08-01",
        "2025-09-31 10:00:00",
        "2025-08-01 00:00:60",
    ]
    assert (
        apply(spark, "string", dump, time.parse_dump_time)
        == [august(0, 0, 1.5)] + [None] * 3
    )
    feed = [
        "2025-08-01T00:00:00Z",
        "2025-08-01T02:00:00+02:00",
        "2025-08-01T00:00:00",
        "now",
    ]
    assert (
        apply(spark, "string", feed, time.parse_iso_time) == [august()] * 2 + [None] * 2
    )


def test_bin_start_is_inclusive_and_handles_timestamps_before_origin(spark):
    def floor_to_seven_hours(column):
        return time.bin_start(column, 7 * time.HOUR, august())

    timestamps = [august(7), august(7, seconds=-1e-6), august(-1), august(29)]
    expected = [august(7), august(0), august(-7), august(28)]
    assert apply(spark, "timestamp", timestamps, floor_to_seven_hours) == expected


def test_timestamps_are_formatted_in_utc_and_truncated_to_millis(spark):
    # The first wall-clock time falls in a DST gap in the session time zone.
    timestamps = [datetime(2025, 10, 5, 2, 30, 0, 999999, UTC), time.from_micros(-1500)]
    formatted = apply(
        spark,
        "timestamp",
        timestamps,
        lambda column: time.format_utc_timestamp(column, millis=True),
    )
    assert formatted == ["2025-10-05T02:30:00.999Z", "1969-12-31T23:59:59.998Z"]


def test_json_list_serializes_arrays_without_escaping_non_ascii(spark):
    arrays = [[], ['a","b', None, "é😀\\\n"]]
    expected = [json.dumps(strings, ensure_ascii=False) for strings in arrays]
    assert apply(spark, "array<string>", [*arrays, None], text.json_list) == [
        *expected,
        None,
    ]


def test_entropy_matches_known_values(spark):
    groups = [[3, 1], [5, 5, 5], [10, 4, 1], [6]]
    rows = [(group, count) for group, counts in enumerate(groups) for count in counts]
    entropy_df = (
        make_df(spark, {"g": "int", "c": "bigint"}, rows).groupBy("g").agg(entropy("c"))
    )
    values = [value for _, value in collect_tuples(entropy_df)]
    assert values == pytest.approx([0.562335, 1.098612, 0.803315, 0], abs=1e-6)
    assert values[1] <= math.log(3) and values[3] == 0


def test_entropy_is_identical_across_partition_counts(spark):
    count_dfs = [
        spark.range(1, 5000, 1, num_partitions).selectExpr("id % 97 + 1 AS c")
        for num_partitions in (1, 3, 7)
    ]
    assert len({df.agg(entropy("c")).first()[0] for df in count_dfs}) == 1
