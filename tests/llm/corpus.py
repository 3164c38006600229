"""Helpers for building small test corpora. All texts are synthetic."""

import os
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
from tokenizers import Tokenizer

from burstlens.session import materialize

STOP_WORDS = ["the", "of", "and", "to"]
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "ße", "vé", "on", "dar", "is"]

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    count counts kept n_words size key row plan copies weight target range group ids start length
    spans hash fingerprint bands bucket text_id class_id token score n_tokens packet host path rule
    verdict prefix vector is_query is_probe rank
""".split()


def prose(seed, words=80):
    """Generate sentences of synthetic words that pass the quality rules."""
    rng = Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() + ("." if i % 9 == 8 else "") for i in range(words))


def edited(text, *positions):
    """Return the text with the words at ``positions`` replaced."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


LONG_TEXT = prose("long", 400_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  Two  words \n",
    "It's   we'll—DON'T 12,5%.\n\n\n  a. b,c 😀é e\u0301 ΟΔΟΣ İ\n",
    "x\u00a0  y \u2003z\u0085 \u3000.\x00\x1c  ",
    "a<|endoftext|> b <|endoftext|>\n<|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "ab" * 20_000,
    "same line\nsame line\n\nother\n \nsame line",
    prose(1),
    prose(1),
]


def documents(spark, rows, partitions=3):
    """Build a DataFrame from texts or (doc_id, text[, source]) tuples, adding conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [dict(zip(("doc_id", "text", "source"), (*row, "web"))) for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, schema), partitions
    )


def with_conflicting_columns(spark, table, partitions=3):
    df = materialize(spark.createDataFrame(table).repartition(partitions))
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_tokenizer_json(tokenizer):
    return Path(os.environ["TOKENIZER_DIR"], tokenizer).read_text()


@cache
def library_ids(tokenizer, text):
    """Return reference token ids by encoding the full text with the ``tokenizers`` library."""
    return (
        _load_reference_tokenizer(tokenizer)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@cache
def _load_reference_tokenizer(tokenizer):
    return Tokenizer.from_str(read_tokenizer_json(tokenizer))
