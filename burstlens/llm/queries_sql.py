"""DuckDB reference SQL used in tests, for the corpus queries that can be expressed in SQL."""

from burstlens.llm.quality import STOP_WORDS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_STOP_WORDS_SQL = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

QUALITY_VERDICTS = rf"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS gram
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
          FROM (FROM windows QUALIFY count(gram) OVER (PARTITION BY doc_id, gram) > 1))
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len([word FOR word IN words IF word IN ({_STOP_WORDS_SQL})]) AS n_stop_words,
           len(regexp_extract_all(text, '\p{{Lu}}\p{{Lu}}+')) AS n_capital_runs,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
               AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, n_words::DOUBLE AS "length",
           n_repeat_words / greatest(n_words, 1) AS repeat_ratio,
           word_chars / greatest(n_words, 1) AS mean_word_length,
           n_symbols / greatest(n_words, 1) AS symbol_ratio,
           n_capital_runs / greatest(n_words, 1) AS shouting_ratio,
           n_stop_words / greatest(n_words, 1) AS stop_word_ratio,
           n_dup_lines / greatest(n_lines, 1) AS duplicate_line_ratio,
           n_bullet_lines / greatest(n_lines, 1) AS bullet_line_ratio,
           n_ellipsis_lines / greatest(n_lines, 1) AS ellipsis_line_ratio,
           concat_ws(',',
               if(n_words < 50, 'length', NULL),
               if(repeat_ratio > 0.5, 'repeat_ratio', NULL),
               if(mean_word_length NOT BETWEEN 2.5 AND 12, 'mean_word_length', NULL),
               if(symbol_ratio > 0.1, 'symbol_ratio', NULL),
               if(shouting_ratio > 0.4, 'shouting_ratio', NULL),
               if(stop_word_ratio < 0.02, 'stop_word_ratio', NULL),
               if(duplicate_line_ratio > 0.5, 'duplicate_line_ratio', NULL),
               if(bullet_line_ratio > 0.9, 'bullet_line_ratio', NULL),
               if(ellipsis_line_ratio > 0.3, 'ellipsis_line_ratio', NULL)) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept,
       * EXCLUDE (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
FROM judged
"""

URL_VERDICTS = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
