-- Every distinct raw teacher spelling and its cleaned name (case, bracketed notes, whitespace, aliases).
WITH raw AS (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL),
norm AS (SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM raw)
SELECT raw_teacher, coalesce(a.canonical, n) AS teacher
FROM norm LEFT JOIN name_aliases a ON a.alias = norm.n
