"""Threshold-based quality rules, compiled into a single projection of built-in Spark expressions.

The rules need no shuffle or Python UDFs, so they run in one scan regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.llm.documents import WORD, text_or_empty

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on are as with by be at this from or an have not
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es
    le la les de des du et un une en est que qui dans pour pas sur par avec au il ne
    el la los las de del y que en un una por con no se es para su al lo como
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """A range check on the ``count`` metric, optionally divided by the ``per`` metric.

    Both bounds are inclusive. A ratio with a zero denominator evaluates to 0.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def value(self, counts: Column) -> Column:
        if self.per is None:
            return counts[self.count].cast("double")
        return F.coalesce(
            F.try_divide(counts[self.count], counts[self.per]), F.lit(0.0)
        )

    def fails(self, counts: Column) -> Column:
        return ~self.value(counts).between(self.at_least, self.at_most)


# Always applied, in addition to the rules the caller selects.
BASE_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repeat_ratio", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    QualityRule(
        "mean_word_length", "word_chars", per="n_words", at_least=2.5, at_most=12
    ),
    QualityRule("symbol_ratio", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("shouting_ratio", "n_capital_runs", per="n_words", at_most=0.4),
    QualityRule("stop_word_ratio", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("duplicate_line_ratio", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_line_ratio", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_line_ratio", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, text counts, rule values, ``failed_rules`` and pass/fail flags per row.

    ``base_failed`` is true if any base rule failed, and ``kept`` is true if all rules passed. Null
    text is treated as empty, so its counts are zero and it fails the length rule. Texts are never
    truncated. Rows are evaluated independently; duplicate rows and null ids are preserved.
    """
    all_rules = (*BASE_RULES, *rules)
    counts = F.col("counts")
    return docs.select(
        "doc_id", text_counts(text_or_empty(), stop_words).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        *(rule.value(counts).alias(rule.name) for rule in all_rules),
        _failed_rules(all_rules, counts).alias("failed_rules"),
        (F.size(_failed_rules(BASE_RULES, counts)) > 0).alias("base_failed"),
        (F.size(_failed_rules(all_rules, counts)) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that pass :func:`judge_quality`, keeping all input columns."""
    counts = text_counts(text_or_empty(), stop_words)
    failures = _let(
        counts, lambda bound_counts: _failed_rules((*BASE_RULES, *rules), bound_counts)
    )
    return docs.filter(F.size(failures) == 0)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts available to quality rules. Blank lines are ignored."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _failed_rules(rules: Sequence[QualityRule], counts: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(rule.fails(counts), rule.name) for rule in rules))
    )


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 1).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        joined = F.concat_ws(
            " ", *(F.get(words, start + step) for step in range(REPEAT_WINDOW))
        )
        return F.struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(ngrams, index + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    last_start = F.size(words) - REPEAT_WINDOW
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    )
    return F.when(last_start > 0, _let(sorted_ngrams, count_covered_words)).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` reuses it or the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), 0)
