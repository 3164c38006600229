"""Time series grids, gap filling and shared SQL expression helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

type Pairs = Mapping[str, tuple[str, str]]


@dataclass(frozen=True)
class Grid:
    """A time grid for series identified by ``keys``, with steps from 0 to ``length - 1``.

    ``padding`` is the number of steps per gap already filled by :func:`fill_gaps`. Lags up to that
    size can use a row offset, which is cheaper than a range frame.
    """

    keys: tuple[str, ...]
    length: int
    padding: int = 0

    def over(self, frame: str = "") -> str:
        """Return an OVER clause partitioned by the series keys and ordered by step."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY step {frame})"

    def earlier(self, measure: str, steps: int) -> str:
        """Return SQL for ``measure`` lagged by ``steps``; null if that is before step 0."""
        if steps <= self.padding:
            return f"lag({measure}, {steps}) {self.over()}"
        lagged_sql = f"max({measure}) {self.over(lag_frame_sql(steps))}"
        return f"if(step < {steps}, NULL, coalesce({lagged_sql}, 0))"

    @property
    def gap_end(self) -> str:
        """SQL for the step before a series' next row, or the grid's last step if there is none."""
        return f"lead(step, 1, {self.length}) {self.over()} - 1"


def fill_gaps(
    series: DataFrame, grid: Grid, measures: Sequence[str], padding: int | None = None
) -> DataFrame:
    """Zero-fill all missing steps in each series, or only the first ``padding`` steps of each gap.

    Each row generates the missing steps after it, so only the sparse rows are shuffled. The
    partition count is fixed because Spark would base it on the small input, not the exploded output.
    """
    num_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fill_limit = padding or grid.length
    steps_sql = f"sequence(active_step, least(gap_end, active_step + {fill_limit}))"
    leading_sql = f"sequence(0, least(active_step, {fill_limit}) - 1)"
    return (
        series.repartition(num_partitions, *grid.keys)
        .selectExpr(
            *grid.keys,
            *measures,
            "step AS active_step",
            f"step > 0 AND lag(step) {grid.over()} IS NULL AS starts_late",
            f"{grid.gap_end} AS gap_end",
        )
        .selectExpr(
            "*",
            f"explode(if(starts_late, concat({leading_sql}, {steps_sql}), {steps_sql})) AS step",
        )
        .selectExpr(
            *grid.keys,
            "step",
            *(f"if(step = active_step, {name}, 0) AS {name}" for name in measures),
        )
    )


def repeat_through_gaps(series: DataFrame, grid: Grid) -> DataFrame:
    """Forward-fill each row through the missing steps that follow it.

    Once a gap is longer than the window, lags and rolling statistics stop changing. Computing them
    on rows padded beyond the window and then forward-filling therefore covers every step without
    sorting the full panel.
    """
    intervals_df = series.withColumn("gap_end", F.expr(grid.gap_end))
    return intervals_df.withColumn(
        "step", F.expr("explode(sequence(step, gap_end))")
    ).drop("gap_end")


def add(
    df: DataFrame, column_exprs: Mapping[str, str], keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Select the ``keep`` columns, followed by new columns from a name-to-SQL mapping."""
    return df.selectExpr(
        *keep, *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def mask_warm_up(column_exprs: Mapping[str, str], window: int) -> dict[str, str]:
    """Wrap each expression so that it is null until a full window of steps has passed."""
    return {
        name: f"if(step < {window - 1}, NULL, {expr})"
        for name, expr in column_exprs.items()
    }


def lag_frame_sql(offset: int) -> str:
    return f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"


def product_column_name(x: str, y: str) -> str:
    """Return the name of the intermediate column for two measures' covariance or co-moment."""
    return f"{x}_by_{y}"


def correlation_sql(x: str, y: str, variance_condition: str) -> str:
    """Return SQL for a correlation from :func:`product_column_name` columns.

    The result is null unless both variance terms satisfy ``variance_condition``.
    """
    var_x = product_column_name(x, x)
    var_y = product_column_name(y, y)
    clamped_sql = f"greatest(-1D, least(1D, {product_column_name(x, y)} / sqrt({var_x} * {var_y})))"
    return f"if({var_x} {variance_condition} AND {var_y} {variance_condition}, {clamped_sql}, NULL)"


def distinct_measures(pairs: Iterable[tuple[str, str]]) -> list[str]:
    return list(dict.fromkeys(name for pair in pairs for name in pair))


def add_variance_pairs(pairs: Pairs) -> list[tuple[str, str]]:
    """Return the distinct pairs plus each measure paired with itself, for its variance."""
    variance_pairs = [(name, name) for name in distinct_measures(pairs.values())]
    return list(dict.fromkeys([*pairs.values(), *variance_pairs]))
