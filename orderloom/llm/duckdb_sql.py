"""DuckDB versions of the corpus queries expressible in SQL, run against a `documents` view."""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS text,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH texts AS (
    SELECT doc_id, text, if(text <> '', string_split(text, chr(10)), []) AS lines FROM documents
), trimmed AS (
    SELECT doc_id, generate_subscripts(lines, 1) - 1 AS line_no,
           regexp_replace(unnest(lines), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line
    FROM texts
), counted AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM trimmed WHERE line <> ''
), stretches AS (
    SELECT doc_id, line_no, line_no AS last_line, [line] AS stretch, words FROM counted
    UNION
    SELECT doc_id, line_no, max(line_no) OVER two, list(line) OVER two, sum(words) OVER two
    FROM counted
    WINDOW two AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING)
    UNION
    SELECT doc_id, line_no, max(line_no) OVER three, list(line) OVER three, sum(words) OVER three
    FROM counted
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, generate_series(line_no, last_line) AS numbers FROM stretches
    WHERE len(stretch) = 3 OR words > 50
    QUALIFY row_number() OVER (PARTITION BY stretch ORDER BY doc_id, line_no) > 1
), marked AS (
    SELECT *, list_sort(list_distinct(coalesce(numbers, []))) AS removed_lines
    FROM texts LEFT JOIN (SELECT doc_id, flatten(list(numbers)) AS numbers FROM repeats GROUP BY 1)
        USING (doc_id)
)
SELECT doc_id,
       if(numbers IS NULL, text, coalesce(array_to_string(
           list_filter(lines, lambda line, n: n - 1 NOT IN removed_lines), chr(10)), '')) AS text,
       len(lines) AS n_lines, len(removed_lines) AS n_removed, removed_lines
FROM marked
"""
