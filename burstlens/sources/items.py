"""Export classified pages as a single JSON array for the website."""

from __future__ import annotations

from pyspark.sql import DataFrame

from burstlens.session import new_work_dir
from burstlens.sources.files import Files

ITEM_FIELDS = ("prediction", "title", "description", "url", "event_timestamp")


def publish_items(items_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a JSON array of the items sorted by URL, or ``[]`` if there are none.

    The ``thumbnail`` key is omitted when null. Executors serialize the JSON, and their part files
    are then concatenated into a temporary file that atomically replaces the target.
    """
    spark = items_df.sparkSession
    fields = ", ".join(ITEM_FIELDS)
    json_options = "map('ignoreNullFields', 'false')"
    json_df = items_df.orderBy("url").selectExpr(f"""',' || if(thumbnail IS NULL,
                      to_json(struct({fields}), {json_options}),
                      to_json(struct({fields}, thumbnail), {json_options}))""")
    staging_dir = new_work_dir(spark, "items")
    json_df.write.text(staging_dir)
    fs = Files(spark)
    part_paths = [f"{staging_dir}/{name}" for name in fs.children(staging_dir)]
    fs.concatenate(part_paths, path, joint=",", head="[", tail="]\n")
