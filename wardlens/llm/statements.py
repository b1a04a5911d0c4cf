"""Reference implementations in plain DuckDB SQL for the corpus queries with exact results. Not optimized for scale."""

from wardlens.llm.quality import STOP_WORDS

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

QUALITY_VERDICTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place,
        list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT row_id, place FROM windows WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY row_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        concat_ws(',',
            CASE WHEN n_words < 10 THEN 'n_words' END,
            CASE WHEN 5 * n_repeat_words > n_words THEN 'repeat_ratio' END,
            CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
            CASE WHEN n_words >= 50 AND 5 * len([w FOR w IN words IF regexp_matches(w, '\pL')]) < 3 * n_words
                THEN 'lettered_ratio' END,
            CASE WHEN 2 * len([w FOR w IN words IF regexp_matches(w, '\p{Lu}{2}')]) > n_words THEN 'shouted_ratio' END,
            CASE WHEN n_words >= 50 AND 50 * len([w FOR w IN words IF list_contains(STOP_WORDS, lower(w))]) < n_words
                THEN 'stop_word_ratio' END,
            CASE WHEN 5 * len([p FOR p IN list_zip(words, words[2:]) IF p[1] = p[2]]) > 2 * n_words
                THEN 'stutter_ratio' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'dup_line_ratio' END,
            CASE WHEN n_words >= 50
                AND 10 * len([l FOR l IN lines IF regexp_matches(l, '^\s*[-*•‣▪]\s')]) > 9 * len(lines)
                THEN 'bullet_line_ratio' END,
            CASE WHEN n_words >= 50 AND 2 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)\s*$')]) > len(lines)
                THEN 'ellipsis_line_ratio' END
        ) AS failed_rules
    FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
""".replace("STOP_WORDS", str(sorted(STOP_WORDS)))

BENCHMARK_OVERLAP = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM (SELECT row_id, id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), phrases AS (
    SELECT id AS item_id, run AS phrase FROM runs WHERE is_item AND (len(run) = 10 OR place = 1)
), candidates AS (
    SELECT row_id, place, run[:size] AS phrase
    FROM runs, (SELECT DISTINCT len(phrase) AS size FROM phrases) WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT row_id, item_id, unnest(range(place, place + len(phrase))) AS place
        FROM candidates JOIN phrases USING (phrase))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id) WHERE NOT is_item
"""
