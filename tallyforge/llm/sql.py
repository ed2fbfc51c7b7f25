"""DuckDB SQL equivalents of the exact corpus jobs, which query views named after the input tables."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY characters DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), runs AS (
    SELECT is_item, id, len(words) AS n_words, start, size, array_to_string(words[start : start + size - 1], ' ') AS run
    FROM worded,
        (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0),
        unnest(range(1, len(words) - size + 2)) starts(start)
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.start, document.start + item.size)) AS word
    FROM runs document JOIN runs item USING (run)
    WHERE item.is_item AND NOT document.is_item AND item.size = least(item.n_words, 10)
), counted AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN counted USING (id) WHERE NOT is_item
"""
