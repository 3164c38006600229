"""URL filtering on hashed host-suffix and path-prefix keys, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.operators.keyed import join_lookup
from burstlens.session import create_literal_df

VERDICTS = ("allow", "block")

# Limits both the number of lookup keys per URL and the size of each broadcast rule.
MAX_RULE_LENGTH = 512

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of (verdict, host, path) rules. Read large rule sets from files."""
    return create_literal_df(
        spark, dict.fromkeys(("verdict", "host", "path"), "string"), rules
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return the ``host``, ``path``, best ``rule`` and ``verdict`` for each page's ``url``.

    A (``verdict``, ``host``, ``path``) rule matches URLs on that host or its subdomains whose path
    starts with the rule's path. The longest match takes precedence; ties prefer the longer host,
    then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is exploded into combinations of host suffix and path prefix, limited to the depths
    and lengths present in the rules. The join key is the first ``prefix_bytes`` of their SHA-256,
    and matches are verified against the full digest. Rule sets too large to broadcast use a
    shuffle join, where Spark splits the skewed keys of popular hosts across tasks.

    A null URL, or one without ``://``, has an empty host and path. Rows are deduplicated on
    ``page_id``, host and path, and null IDs are preserved. A null rule path is treated as empty.
    Raises ``ValueError`` if a rule has no host, an unknown verdict, or a non-empty path without a
    leading slash.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and prefixes 1 to 7 bytes long"
        )
    rules = rules.select(
        "verdict",
        _fold_case(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    n_rules, shapes = _validate_and_summarize_rules(rules)
    rule_entry = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("rule"),
    )
    hashed_rules = rules.select(
        rule_entry.alias("entry"),
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
    ).withColumn("prefix", _hash_prefix("rule_digest", prefix_bytes))

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    exploded_urls = (
        pages.select(
            "page_id",
            _fold_case(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .withColumn("expression", F.explode_outer(_url_lookup_keys(shapes)))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    )
    verified_match = F.when(F.col("digest") == F.col("rule_digest"), F.col("entry"))
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return (
        join_lookup(exploded_urls, hashed_rules, ["prefix"], "left", max_rows=n_rules)
        .groupBy("page_id", "host", "path")
        .agg(F.max(verified_match).alias("winner"))
        .select("page_id", "host", "path", "winner.rule", verdict.alias("verdict"))
    )


def _validate_and_summarize_rules(
    rules: DataFrame,
) -> tuple[int, list[tuple[int, int]]]:
    """Validate rules and return their count and distinct (host label count, path length) shapes."""
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & (F.length(F.concat("host", "path")) <= MAX_RULE_LENGTH)
    )
    shape = F.struct(F.size(F.split("host", r"\.")), F.length("path"))
    n_rules, n_valid, shapes = rules.agg(
        F.count("*"), F.count_if(is_valid), F.collect_set(F.when(is_valid, shape))
    ).first()
    if n_valid < n_rules:
        raise ValueError(f"{n_rules - n_valid} of {n_rules} URL rules are malformed")
    return n_rules, sorted(map(tuple, shapes))


def _url_lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Truncate the URL to each rule shape. Shorter hosts and paths are used in full."""
    shapes_sql = ", ".join(
        f"array({n_labels:d}, {path_len:d})" for n_labels, path_len in shapes
    )
    return F.expr(f"""array_distinct(transform(
            cast(array({shapes_sql}) AS array<array<int>>),
            shape -> substring_index(host, '.', -shape[0]) || left(path, shape[1])))""")


def _hash_prefix(digest_col: str, n_bytes: int) -> Column:
    return F.conv(F.substring(digest_col, 1, 2 * n_bytes), 16, 10).cast("long")


def _fold_case(host: Column) -> Column:
    return F.translate(host, _UPPER, _LOWER)
