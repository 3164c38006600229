"""Non-null boolean flags for a revision, its page and its editor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles of test pages in the article namespace.
TEST_PAGE_SUBSTRING = "/sandbox"
TEST_PAGE_TITLES = ("Sandbox", "Undefined/junk", "Wiki")

# Tags and groups that the wiki software attaches to revisions and accounts.
REVERT_TAGS = ("mw-undo", "mw-rollback", "mw-manual-revert")
MOBILE_TAG = "mobile edit"
MOBILE_WEB_TAG = "mobile web edit"
TEMPORARY_GROUP = "temp"


def is_junk_title(title: str = "page_title") -> Column:
    titles_sql = ", ".join(f"'{name}'" for name in TEST_PAGE_TITLES)
    return F.expr(
        f"(contains({title}, '{TEST_PAGE_SUBSTRING}') OR {title} IN ({titles_sql})) IS TRUE"
    )


def is_revert(tags: str) -> Column:
    """Flag revisions that revert another revision; being reverted does not count."""
    return _has_tag(tags, *REVERT_TAGS)


def is_mobile(tags: str) -> Column:
    return _has_tag(tags, MOBILE_TAG)


def is_mobile_web(tags: str) -> Column:
    return _has_tag(tags, MOBILE_WEB_TAG)


def is_permanent_account(groups: str) -> Column:
    """Flag accounts whose ``groups`` is non-null and does not contain the temporary group."""
    return F.expr(
        f"{groups} IS NOT NULL AND array_contains({groups}, '{TEMPORARY_GROUP}') IS NOT TRUE"
    )


def _has_tag(tags: str, *substrings: str) -> Column:
    """Check whether ``tags``, an array or comma-separated string, contains any given substring."""
    return F.expr(
        " OR ".join(
            f"contains(concat_ws(',', {tags}), '{substring}')"
            for substring in substrings
        )
    )
