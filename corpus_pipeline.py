"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and its result is materialized to shared storage
before the next stage starts. All stages except the last preserve their input columns.
See each operator for its handling of nulls, empty or long texts, ties and duplicate rows. Empty
input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burstlens.llm.jaccard import drop_near_duplicates
from burstlens.llm.mixing import assign_cyclic_weights, mix_sources
from burstlens.llm.pii import redact_personal_data
from burstlens.llm.quality import drop_low_quality
from burstlens.llm.queries import SOURCE_WEIGHTS, pack_with_checksums, read_table
from burstlens.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster; drop rows with a null id."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed."""
    return redact_personal_data(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3. A document keeps its id and appears 0-3 times."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token chunks into sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
