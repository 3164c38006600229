"""Expressions for strict text parsing, page URLs and JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_text(text: str) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.expr(f"if({text} = '', NULL, {text})")


def parse_integer(text: str) -> Column:
    """Parse digits with an optional minus sign as a bigint; null if invalid or out of range."""
    return F.expr(rf"if({text} RLIKE r'^-?\d+\z', try_cast({text} AS bigint), NULL)")


def parse_boolean(text: str) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean; anything else becomes null."""
    return F.expr(f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END")


def split_tags(text: str) -> Column:
    """Split comma-separated tags into an array; null or empty input gives an empty array."""
    return F.expr(f"if({text} != '', split({text}, ',', -1), array())")


def json_list(strings: str) -> Column:
    """Serialize a string array as JSON with comma-space separators and unescaped non-ASCII."""
    array_json = "to_json(array(item))"
    element_json = f"substring({array_json}, 2, length({array_json}) - 2)"
    return F.expr(
        f"'[' || array_join(transform({strings}, item -> {element_json}), ', ') || ']'"
    )


def article_url(title_col: str, domain: str) -> Column:
    """Build the article URL without URL-encoding the title."""
    return F.concat(F.lit(f"https://{domain}/wiki/"), F.expr(title_col))


def history_url(title_col: str, domain: str) -> Column:
    """Build the URL of the page's last 500 revisions, which annotators review to label a burst."""
    return F.concat(
        F.lit(f"https://{domain}/w/index.php?title="),
        F.expr(title_col),
        F.lit("&action=history&offset=&limit=500"),
    )
