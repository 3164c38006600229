"""DuckDB SQL for the panel queries, with exponential weights computed explicitly."""

from burstlens.plans.activity_sql import (
    LATEST_SHEET,
    MONTH_REVISIONS,
    PAGE_HOURLY_STATS,
    page_stats_sql,
    site_stats_sql,
)

_MEASURES = """
    user_ent rev_cnt user_cnt max_cnt_user perm_cnt revert_cnt minor_cnt rev_diff_bytes_total
    rev_bytes_total mob_edits web_mob_edits
""".split()
_MAIN_MEASURES = ("rev_cnt", "user_cnt", "user_ent", "revert_cnt")
_PAIRED_MEASURES = {"rev_user": "user_cnt", "rev_revert": "revert_cnt"}

SERIES_WINDOWS = """
WINDOW series AS (PARTITION BY page_title ORDER BY event_timestamp),
       six AS (PARTITION BY page_title ORDER BY event_timestamp ROWS 5 PRECEDING)
"""


def dense_panel_sql(
    stats_table: str, start_expr: str, steps: int, minutes: int = 60
) -> str:
    """Build SQL for a zero-filled time series per page; ``step`` counts bins from ``start_expr``."""
    filled_columns = ", ".join(f"coalesce({name}, 0) AS {name}" for name in _MEASURES)
    return f"""
    SELECT event_timestamp, page_title, {filled_columns}, step
    FROM (SELECT {start_expr} + to_minutes(step * {minutes}) AS event_timestamp, page_title, step
          FROM (SELECT DISTINCT page_title FROM {stats_table}), range({steps}) AS steps(step))
    LEFT JOIN {stats_table} USING (event_timestamp, page_title)
    """


def moment_exprs(measure: str) -> dict[str, str]:
    is_constant = _is_constant_sql(measure)
    return {
        "var": f"var_samp({measure}) OVER six",
        "skew": f"if({is_constant}, 0, list_aggregate({_centred_values_sql(measure)}, 'skewness'))",
        "kurt": f"if({is_constant}, -3, list_aggregate({_centred_values_sql(measure)}, 'kurtosis'))",
    }


def weighted_history_sql(source: str, lookback_steps: int | None) -> str:
    """Build SQL joining each ``source`` row to its exponentially weighted ``panel`` history."""
    return f"""
    SELECT now.event_timestamp, page_title, now.step, pow(5 / 7, now.step - past.step) AS w,
           {", ".join(f"past.{name}" for name in _MAIN_MEASURES)}
    FROM {source} AS now JOIN panel AS past USING (page_title)
    WHERE past.step <= now.step {f"AND past.step > now.step - {lookback_steps}" if lookback_steps else ""}
    """


def ewm_sql(source: str, lookback_steps: int | None = None) -> str:
    """Build SQL for the main measures' EWM means and variances, and covariances with ``rev_cnt``."""
    mean_columns = ", ".join(
        f"sum(w * {name}) / sum(w) AS {name}_mean" for name in _MAIN_MEASURES
    )
    pairs = {f"{name}_var": (name, name) for name in _MAIN_MEASURES}
    pairs |= {
        f"{name}_cov": ("rev_cnt", measure)
        for name, measure in _PAIRED_MEASURES.items()
    }
    covariance_columns = ", ".join(
        f"""sum(w * ({x} - {x}_mean) * ({y} - {y}_mean)) * sum(w)
            / (sum(w) * sum(w) - sum(w * w)) AS {name}"""
        for name, (x, y) in pairs.items()
    )
    return f"""
    SELECT means.*, {covariance_columns}
    FROM ({weighted_history_sql(source, lookback_steps)})
    JOIN (SELECT event_timestamp, page_title, step, {mean_columns}
          FROM ({weighted_history_sql(source, lookback_steps)}) GROUP BY ALL) AS means
    USING (event_timestamp, page_title)
    GROUP BY ALL
    """


def _is_constant_sql(measure: str) -> str:
    return f"min({measure}) OVER six = max({measure}) OVER six"


def _centred_values_sql(measure: str) -> str:
    return f"[value - {measure} FOR value IN list({measure}) OVER six]"


def _panel_query_sql(columns: dict[str, str], source: str, warm_up: int = 5) -> str:
    select_list = ", ".join(
        f"if(step < {warm_up}, NULL, {columns[name]}) AS {name}" for name in columns
    )
    return f"""
    WITH stats AS (
        SELECT * FROM ({PAGE_HOURLY_STATS}) SEMI JOIN ({LATEST_SHEET}) USING (page_title)),
    panel AS ({dense_panel_sql("stats", "TIMESTAMP '2025-08-01'", 744)})
    SELECT event_timestamp, page_title, {select_list} FROM {source}
    """


def _panel_by_width_sql(minutes: int, steps: int) -> str:
    return f"""(
    WITH stats AS (
        SELECT * FROM ({page_stats_sql(MONTH_REVISIONS, minutes)})
        SEMI JOIN ({LATEST_SHEET}) USING (page_title))
    SELECT {minutes} AS width_minutes, event_timestamp AS bin_start, page_title,
           {", ".join(_MEASURES)}, coalesce(num_pages, 0) AS num_pages,
           coalesce(page_ent, 0) AS page_ent, coalesce(rev_vol, 0) AS rev_vol
    FROM ({dense_panel_sql("stats", "TIMESTAMP '2025-08-01'", steps, minutes)})
    LEFT JOIN ({site_stats_sql(MONTH_REVISIONS, minutes)}) USING (event_timestamp))
    """


ACTIVITY_PANEL_BY_WIDTH = " UNION ALL ".join(
    map(_panel_by_width_sql, (30, 420, 1440), (1488, 107, 31))
)

_OVER_PANEL = f"panel {SERIES_WINDOWS}"

DENSE_PAGE_PANEL = _panel_query_sql(
    {name: name for name in _MEASURES}, "panel", warm_up=0
)

ROLLING_SUMS_MEANS = _panel_query_sql(
    {
        f"{name}_{stat}": sql
        for name in _MEASURES
        for stat, sql in {
            "sum": f"(sum({name}) OVER six)::{'DOUBLE' if name == 'user_ent' else 'BIGINT'}",
            "mean": f"avg({name}) OVER six",
        }.items()
    },
    _OVER_PANEL,
)

ROLLING_MOMENTS = _panel_query_sql(
    {
        f"{name}_{stat}": sql
        for name in ("rev_cnt", "user_cnt", "revert_cnt")
        for stat, sql in moment_exprs(name).items()
    },
    _OVER_PANEL,
)

ROLLING_CORR_COV = _panel_query_sql(
    {
        f"{name}_{stat}": sql
        for name, measure in _PAIRED_MEASURES.items()
        for stat, sql in {
            "cov": f"covar_samp(rev_cnt, {measure}) OVER six",
            "corr": f"""if({_is_constant_sql("rev_cnt")} OR {_is_constant_sql(measure)}, NULL,
                           corr(rev_cnt, {measure}) OVER six)""",
        }.items()
    },
    _OVER_PANEL,
)

EWM_STATS = _panel_query_sql(
    {
        f"{name}_ewm_{stat}": sql
        for name in _MAIN_MEASURES
        for stat, sql in {
            "mean": f"{name}_mean",
            "var": f"{name}_var",
            "std": f"sqrt({name}_var)",
        }.items()
    },
    f"({ewm_sql('panel')})",
)

EWM_CORR_COV = _panel_query_sql(
    {
        f"{name}_{stat}": sql
        for name, measure in _PAIRED_MEASURES.items()
        for stat, sql in {
            "cov": f"{name}_cov",
            "corr": f"""if(least(rev_cnt_var, {measure}_var) < 1e-6, NULL,
                           {name}_cov / sqrt(rev_cnt_var * {measure}_var))""",
        }.items()
    },
    f"({ewm_sql('panel')})",
)

_LAGS = {
    (k, name): f"lag({name}, {k}) OVER series"
    for k in range(1, 7)
    for name in _MAIN_MEASURES
}
LAGS_AND_SLOPES = _panel_query_sql(
    {f"lag{k}_{name}": lag for (k, name), lag in _LAGS.items()}
    | {
        f"slope{k}_{name}": f"({name} - {lag}) / {k}"
        for (k, name), lag in _LAGS.items()
    },
    _OVER_PANEL,
    warm_up=0,
)
