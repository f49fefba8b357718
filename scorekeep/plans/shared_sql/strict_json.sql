-- The column `text` if it is strict JSON. DuckDB itself accepts trailing commas, NaN and
-- repeated keys.
CASE WHEN json_valid(text)
    AND NOT regexp_matches(
        regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g'), ',\s*[}\]]|(?i:nan|inf)'
    )
    AND (
        SELECT count(*) = count(DISTINCT (node.parent, node.key))
        FROM json_tree(CASE WHEN json_valid(text) THEN text END) AS node
    )
THEN text::JSON END
