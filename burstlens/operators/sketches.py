"""Approximate aggregates from mergeable sketches, for periods too large to count exactly.

Each task builds fixed-size sketches of its rows. These are merged in two stages, first within
buckets and then across buckets, so that no single task receives a sketch from every other task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstlens.functions.stats import double
from burstlens.functions.time import utc_date

_SKETCH_BUCKET = "spark_partition_id() % 64"

# Theta sketches of 2^14 hashes are exact up to that cardinality, with about 0.8% error above it.
_THETA_BITS = 14


def estimate_daily_reach(revisions: DataFrame) -> DataFrame:
    """Count revisions per UTC day and estimate daily and month-to-date distinct pages and editors.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect estimates.
    """
    # Sketches skip empty strings, which are valid names here; the prefix ensures they are counted.
    sketch_inputs = {
        "pages": "'=' || page_title",
        "editors": "'=' || event_user_text_historical",
    }
    daily_df = (
        revisions.withColumns(
            {"event_date": utc_date("event_timestamp"), "lane": F.expr(_SKETCH_BUCKET)}
        )
        .groupBy("event_date", "lane")
        .agg(
            F.expr("count(*) AS revisions"),
            *(
                F.expr(f"theta_sketch_agg({expr}, {_THETA_BITS}) AS {name}")
                for name, expr in sketch_inputs.items()
            ),
        )
        .groupBy("event_date")
        .agg(
            F.expr("sum(revisions) AS revisions"),
            *(
                F.expr(f"theta_union_agg({name}, {_THETA_BITS}) AS {name}")
                for name in sketch_inputs
            ),
        )
    )
    month_to_date_window = (
        "OVER (PARTITION BY trunc(event_date, 'month') ORDER BY event_date)"
    )
    sketches = {f"day_{name}": name for name in sketch_inputs} | {
        f"month_{name}": f"theta_union_agg({name}, {_THETA_BITS}) {month_to_date_window}"
        for name in sketch_inputs
    }
    estimates = (
        f"theta_sketch_estimate({sketch}) AS {name}"
        for name, sketch in sketches.items()
    )
    return daily_df.selectExpr("event_date", "revisions", *estimates)


def find_heavy_hitter_pages(
    revisions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every title with over ``min_share`` of all revisions, and none with under half that.

    Frequent-items sketches bound the error regardless of row order; they are sized here to keep it
    under an eighth of ``min_share``. Only the sketches are shuffled, not the raw titles.
    """
    max_items_tracked = math.ceil(21 / min_share)
    top_k = math.ceil(2 / min_share)
    bucket_sketches_df = revisions.groupBy(F.expr(f"{_SKETCH_BUCKET} AS lane")).agg(
        F.expr(f"approx_top_k_accumulate(page_title, {max_items_tracked}) AS sketch"),
        F.expr("count(*) AS revisions"),
    )
    # Group by a constant so that empty input yields no rows, unlike a global aggregate.
    merged_df = bucket_sketches_df.groupBy(F.expr("'all' AS scope")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(revisions) AS total_revisions"),
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (page_title, estimated_revisions)",
        "total_revisions",
    ).filter(f"estimated_revisions > {double(0.75 * min_share)} * total_revisions")


def estimate_feature_quartiles(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each feature's exact row count, min and max, and quartiles within ``rank_error``."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    accuracy = math.ceil(1 / rank_error)
    quartiles = (f"q[{i}] AS q{i + 1}" for i in range(3))
    return (
        df.selectExpr(f"stack({len(features)}, {stack_args}) AS (feature, value)")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(value) AS min_value"),
            F.expr(
                f"approx_percentile(value, array(0.25, 0.5, 0.75), {accuracy}) AS q"
            ),
            F.expr("max(value) AS max_value"),
        )
        .selectExpr("feature", "row_count", "min_value", *quartiles, "max_value")
    )
