"""Tests for query plan properties that affect scalability on a large cluster."""

import re
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from burstlens.operators import keyed, labels
from burstlens.operators.ordering import number_rows
from burstlens.plans import inputs
from burstlens.plans.catalog import all_queries
from burstlens.session import (
    run_concurrently,
    materialize,
    get_shared_dir,
    temporary_work,
)
from burstlens.sources.files import Files
from tests.rows import august, make_df, label, collect_tuples

QUERIES = {**all_queries(), "training_rows": inputs.training_rows}
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("name", "most_shuffles", "most_broadcasts"),
    [
        ("article_revisions", 0, 0),
        ("audit_dump_lines", 1, 0),
        ("editor_hourly_stats", 1, 0),
        ("page_hourly_stats", 2, 0),
        ("site_hourly_stats", 2, 0),
        ("max_burst_per_hour", 2, 0),
        ("revision_tag_sets", 2, 0),
        ("feed_join_coverage", 2, 0),
        ("burst_traffic_share", 3, 1),
        ("burst_trend_features", 3, 0),
        ("labeled_page_history", 2, 2),
        ("live_revisions", 3, 0),
        ("ewm_stats", 6, 1),
        ("rolling_moments", 6, 1),
        ("training_rows", 8, 2),
    ],
)
def test_plans_stay_distributed_and_in_the_jvm(
    spark, sample_dir, set_conf, name, most_shuffles, most_broadcasts
):
    set_conf(NO_AUTOMATIC_BROADCAST)
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InArrow", plan)
    assert plan.count("Exchange hashpartitioning") <= most_shuffles
    assert plan.count("BroadcastExchange") <= most_broadcasts


@pytest.mark.parametrize(
    "name", ["rolling_moments", "ewm_stats", "training_rows", "standard_scale_features"]
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, set_conf, capsys, name
):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "5000"})
    plan = get_physical_plan(QUERIES["site_hourly_stats"](spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    for predicate in (
        "EqualTo(page_namespace,0)",
        "EqualTo(event_entity",
        "LessThan(event_time",
    ):
        assert predicate in pushed_filters
    assert len(read_schema.split(",")) == 4


@pytest.mark.parametrize(
    ("name", "scans"), [("training_rows", 2), ("rolling_moments", 1)]
)
def test_semi_join_filters_pages_before_first_shuffle(
    spark, sample_dir, set_conf, name, scans
):
    set_conf(NO_AUTOMATIC_BROADCAST)
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall("FileScan.*event_entity", plan)) == scans
    (wide_scan,) = re.finditer("FileScan.*event_user_text_historical", plan)
    pre_shuffle_plan = plan[: wide_scan.start()].rpartition("Exchange")[2]
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "BLOOM_WORDS", 200)
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    assert 1000 < keyed.apply_bloom_filter(df, keys_df, ["id"]).count() < 1400
    assert collect_tuples(keyed.matching(df, keys_df, ["id"])) == collect_tuples(
        keys_df
    )


def test_page_history_avoids_skew_when_labels_exceed_broadcast_limit(
    spark, set_conf, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    set_conf({**NO_AUTOMATIC_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    title = F.expr("if(id % 3 = 0, 'Hot', string(id))")
    timestamp = F.lit(august(0, 30))
    revisions_df = spark.range(9000).withColumns(
        {"page_title": title, "event_timestamp": timestamp}
    )
    labels_df = make_df(
        spark, "burst_labels", [label(1, august(), "Hot"), label(2, august(1), "1")]
    )
    history_df = labels.get_page_history(revisions_df, labels_df, inputs.MONTH)
    assert collect_tuples(history_df.groupBy("in_labeled_hour").count()) == [
        (False, 1),
        (True, 3000),
    ]
    assert max(
        collect_tuples(history_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (750,)


def test_salted_lookup_join_replicates_only_hot_keys(spark, set_conf):
    set_conf({**NO_AUTOMATIC_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    joined_df = keyed.join_lookup(df, lookup_df, ["key"], "left", salt_by=F.col("id"))
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )

    def get_max_shuffle_records(node):
        records_written = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_maxima = [
            get_max_shuffle_records(children.apply(n)) for n in range(children.size())
        ]
        return max(
            [
                records_written.get().value() if records_written.isDefined() else 0,
                *child_maxima,
            ]
        )

    assert (
        get_max_shuffle_records(joined_df._jdf.queryExecution().executedPlan()) == 9000
    )


def test_downstream_conditions_do_not_repeat_text_parsing(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["audit_dump_lines"](spark, sample_dir)).count(
            "split("
        )
        == 1
    )
    plan = get_physical_plan(QUERIES["audit_feed_messages"](spark, sample_dir))
    assert plan.count("from_json(StructField(events") == 3


def test_top_pages_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_pages_per_hour"](spark, sample_dir))
    assert re.search("WindowGroupLimit.*25, Partial", plan)


def test_lookup_on_aggregated_table_uses_aqe_skew_join(spark, set_conf):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    set_conf({f"spark.sql.adaptive.{name}": "20k" for name in size_configs})
    set_conf({**NO_AUTOMATIC_BROADCAST, "spark.sql.shuffle.partitions": "64"})
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    lookup_df = spark.range(90_000).groupBy(F.expr("id % 90000 AS key")).count()
    joined_df = keyed.join_lookup(df, lookup_df, ["key"], "left")
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_broadcasts_only_within_row_limit(spark, set_conf):
    set_conf(NO_AUTOMATIC_BROADCAST)
    for excess, expected in ((0, True), (1, False)):
        max_rows = keyed.MAX_BROADCAST_ROWS + excess
        joined_df = keyed.join_lookup(
            spark.range(9), spark.range(3), ["id"], max_rows=max_rows
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == expected


def test_row_numbering_stays_distributed_with_skewed_sort_key(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).selectExpr("id div 9000 AS hour", "id")
    numbered = number_rows(df, ["hour", "id"])
    rows_per_file = numbered.rows.groupBy(F.input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < 2000


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_temporary_work_cleans_up_only_its_own_files(spark):
    exists = Files(spark).exists
    persistent_files = materialize(spark.range(3)).inputFiles()
    with temporary_work(spark):
        (temp_files,) = run_concurrently(
            spark, lambda n: materialize(spark.range(n)).inputFiles(), [3]
        )
        assert all(map(exists, temp_files))
    assert all(map(exists, persistent_files)) and not any(map(exists, temp_files))


def test_cluster_requires_checkpoint_dir():
    mock_sc = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=mock_sc, conf={}))
    get_shared_dir(
        SimpleNamespace(
            sparkContext=mock_sc, conf={"spark.checkpoint.dir": "hdfs:///x"}
        )
    )
    mock_sc.setCheckpointDir.assert_called_once_with("hdfs:///x")
