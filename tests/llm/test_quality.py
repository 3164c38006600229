import re
from collections import Counter

import pytest

from burstlens.llm.quality import QualityRule, drop_low_quality, judge_quality
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    prose,
)
from tests.rows import collect_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "<b>#1 & $2</b>",
    ]
    expected = [
        (n, *compute_expected_counts(text or "")) for n, text in enumerate(texts)
    ]
    assert (
        collect_tuples(judge_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS)
        == expected
    )


def test_each_rule_rejects_only_its_targeted_defect(spark):
    words = prose(2, 120).split()
    lines = [prose(n, 12) for n in range(10)]
    failing_text_by_rule = {
        "length": prose(2, 49),
        "repeat_ratio": " ".join(words[:30] * 3),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in words
        ),
        "symbol_ratio": " ".join(
            f"#{word}" if len(word) > 3 else word for word in words
        ),
        "shouting_ratio": " ".join(
            word.upper() if len(word) > 3 else word for word in words
        ),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "duplicate_line_ratio": "\n".join([prose(3, 200), *["menu"] * 5]),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    quality_df = judge_quality(
        documents(spark, [*failing_text_by_rule.values(), prose(2, 50)])
    )
    actual = [
        row[1:]
        for row in collect_tuples(
            quality_df, "doc_id", "failed_rules", "base_failed", "kept"
        )
    ]
    expected = [
        ([name], name in ("length", "repeat_ratio"), False)
        for name in failing_text_by_rule
    ]
    assert actual == [*expected, ([], False, True)]


@pytest.mark.parametrize(("single_words", "fails"), [(50, False), (49, True)])
def test_repeat_ratio_fails_only_above_half_even_with_custom_rules(
    spark, single_words, fails
):
    text = " ".join(
        [*(f"r{n}" for n in [*range(25)] * 2), *map(str, range(single_words))]
    )
    rules = [QualityRule("symbols", "n_symbols", at_most=0)]
    quality_df = judge_quality(documents(spark, [text]), rules)
    assert collect_tuples(quality_df, "base_failed", "kept", "symbols") == [
        (fails, not fails, 0)
    ]


def test_filter_preserves_duplicate_rows_null_ids_and_all_columns(spark):
    docs = documents(
        spark, [(1, prose(1)), (1, prose(1)), (None, prose(2), None), (3, None)]
    )
    assert collect_tuples(drop_low_quality(docs)) == collect_tuples(
        docs.filter("text IS NOT NULL")
    )


def test_plan_has_no_shuffle_udf_or_repeated_text_processing(spark):
    for df in (
        judge_quality(documents(spark, [])),
        drop_low_quality(documents(spark, [])),
    ):
        plan = get_physical_plan(df).split("FileScan")[0]
        assert not re.search("Exchange|Python|Arrow|Generate", plan)
        assert plan.count("sort_array(") == 1
        assert df.isEmpty()
