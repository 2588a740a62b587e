-- What is left of each document without the 50-byte strings that a document with a smaller id also has.
WITH suffixes AS (
    SELECT doc_id, unnest(range(1, strlen(text) + 1)) AS place, encode(text)[place:place + 49] AS ahead FROM documents
),
judged AS (
    SELECT
        doc_id, place, hex(ahead[1:1]) AS digits,
        octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM suffixes
),
marked AS (
    SELECT
        *,
        bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id, count(place) AS n_bytes, count(place) FILTER (is_removed) AS n_removed,
    count(place) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
