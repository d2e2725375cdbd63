"""DuckDB reference implementations of selected corpus queries, for validation on small tables."""

QUALITY_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, [word, lead(word, 1) OVER along, lead(word, 2) OVER along] AS three
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM recurring)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
        len([run FOR run IN regexp_extract_all(body, '\p{Lu}{2,}\p{Ll}?')
            IF regexp_matches(run, '\p{Lu}$')]) AS n_shouted_words
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= n_lines
        AND 5 * n_letterless_words <= n_words
        AND 2 * n_shouted_words <= n_words AS kept
FROM measured
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines
), widespread AS (
    SELECT bare, true AS doomed
    FROM (SELECT DISTINCT bare, source FROM trimmed WHERE bare <> '')
    GROUP BY bare
    HAVING count(*) >= 10
), rebuilt AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (doomed IS NULL), '') AS text,
        count(doomed) AS n
    FROM trimmed LEFT JOIN widespread USING (bare)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
