-- Raw teacher spellings linked by cleaning alike or sharing a student in a slot, with component and size.
WITH RECURSIVE names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
nodes AS (SELECT raw_teacher AS node, clean FROM names),
by_name AS (SELECT node AS a, min(node) OVER (PARTITION BY clean) AS b FROM nodes),
slots AS (SELECT DISTINCT code, class_type, date, start_time, teacher AS node FROM pending_rows
          WHERE teacher IS NOT NULL AND code IS NOT NULL AND class_type IS NOT NULL AND date IS NOT NULL AND start_time IS NOT NULL),
by_slot AS (SELECT node AS a, min(node) OVER (PARTITION BY code, class_type, date, start_time) AS b FROM slots),
edges AS (SELECT a, b FROM by_name UNION SELECT b, a FROM by_name UNION SELECT a, b FROM by_slot UNION SELECT b, a FROM by_slot),
reach(node, r) AS (SELECT node, node FROM nodes UNION SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.r),
comp AS (SELECT node, min(r) AS cluster FROM reach GROUP BY node)
SELECT node AS raw_teacher, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM comp
