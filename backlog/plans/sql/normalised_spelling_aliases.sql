-- Every normalised spelling and the name after the alias list.
WITH n AS (SELECT DISTINCT trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS name FROM pending_rows WHERE teacher IS NOT NULL)
SELECT n.name, coalesce(a.canonical, n.name) AS teacher FROM n LEFT JOIN name_aliases a ON a.alias = n.name
