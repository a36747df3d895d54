"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from tillcast.llm.quality import STOP_WORDS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"

QUALITY_REPORT = rf"""
WITH {_TEXTS_CTE}, split AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE phrase IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words FROM placed
    WHERE lower(word) IN {tuple(STOP_WORDS)} GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '{_WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           length(regexp_replace(text, '\P{{Lu}}', '', 'g')) AS n_capitals,
           coalesce(n_stop_words, 0) AS n_stop_words,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([l FOR l IN lines IF regexp_matches(l, '^{_WHITESPACE_PATTERN}*[-*•‣◦]{_WHITESPACE_PATTERN}')]) AS n_bullets,
           len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…){_WHITESPACE_PATTERN}*$')]) AS n_cut_off
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'too_short', NULL),
        if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words,
           'odd_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(2 * n_capitals > word_chars, 'shouting', NULL),
        if(n_words = 0 OR 100 * n_stop_words < 3 * n_words, 'not_prose', NULL),
        if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
        if(10 * n_dup_lines > 3 * n_lines, 'repeated_lines', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_list', NULL),
        if(10 * n_cut_off > 3 * n_lines, 'teasers', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

LINE_DEDUP_REPORT = rf"""
WITH {_TEXTS_CTE}, lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE {_TEXTS_CTE}, starts AS (
    SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS place
    FROM (SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN}) AS words
          FROM texts)
    WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', words[place], words[place + 1], words[place + 2], words[place + 3])
               AS shingle
    FROM starts
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def build_chat_digests_sql(turns_table: str) -> str:
    """Build a query that computes the expected chat digests directly from a table of raw turns."""
    return rf"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM {turns_table}
), placed AS (
    SELECT *, row_number() OVER in_order AS place, role = lag(role) OVER in_order AS continues
    FROM turns WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS spoken,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS trained,
           sum(length(regexp_replace(text, '<[|\\]', '...', 'g')) + if(
               continues,
               length('<|im_sep|>'),
               length('<|im_start|><|im_end|>') + 2
               + length(regexp_replace(role, '<[|\\]|\n', '...', 'g'))
           )) AS formatted_chars
    FROM placed GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars
FROM joined
"""


CHAT_DIGESTS = build_chat_digests_sql("conversations")
