"""Predefined queries that run each operator on a data directory with its standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstlens.llm.jaccard import jaccard_join
from burstlens.llm.language_model import LanguageModel
from burstlens.llm.mixing import assign_cyclic_weights, draw_mix
from burstlens.llm.neighbours import nearest_neighbours
from burstlens.llm.packing import pack_documents
from burstlens.llm.pii import PATTERN_KINDS, find_personal_data
from burstlens.llm.pii_patterns import Span
from burstlens.llm.quality import judge_quality
from burstlens.llm.token_counts import count_tokens
from burstlens.llm.token_files import write_token_files
from burstlens.llm.tokenizing import tokenizer_path
from burstlens.llm.urls import apply_url_rules, create_rule_table
from burstlens.session import new_work_dir

CONTEXT_TOKENS = 1024
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and failed rules."""
    results = judge_quality(read_table(spark, data_dir))
    results = results.withColumn("failed_rules", F.array_join("failed_rules", ","))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _move_columns_first(results, "doc_id", *count_columns, "base_failed", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8)."""
    return jaccard_join(read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, searching all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, is_query=F.col("vec_id") % 20 == 0, k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 of the pattern-based spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", *map(span.getField, Span._fields))
        )
        return F.array_join(texts, ",")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 and return each document's contribution in words."""
    docs = read_table(spark, data_dir)
    return draw_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""
    docs = read_table(spark, data_dir)
    output_dir = new_work_dir(spark, "tokens")
    files = write_token_files(
        docs, output_dir, tokenizer_path(WORD_TOKENIZER), WORD_END_ID
    )
    return files.read(spark).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 256-, 512- and 1024-token sequences and return segment locations."""
    return pack_with_checksums(read_table(spark, data_dir)).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model with one seventh of the documents held out, and score all documents."""
    docs = read_table(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 7 = 2")
    model = LanguageModel.train(
        docs.filter(~held_out), new_work_dir(spark, "language-model")
    )
    train_tokens = F.lit(model.unigrams.total).cast("long")
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": train_tokens}
    )
    return _move_columns_first(
        scores, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each segment with its token ids and their CRC32 checksum."""
    segments = pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    segments = segments.withColumn("ids_crc32", F.crc32("ids"))
    return _move_columns_first(segments, "doc_id", "start", "length", "ids_crc32")


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))
