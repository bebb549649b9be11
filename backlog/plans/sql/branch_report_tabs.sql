-- Rows per tab of the 2024-03-25 branch report.
WITH d AS (
  SELECT DISTINCT channel, teacher, class_type, CASE WHEN channel = 'online' THEN service_type END AS service_type,
         date, start_time, level_unit
  FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'),
t AS (SELECT *, regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t FROM d),
b AS (SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t, branch FROM branch_roster),
detail AS (SELECT coalesce(b.branch, 'Other') AS branch FROM t LEFT JOIN b ON t.t = b.t),
routes AS (SELECT DISTINCT value, tab FROM tab_routes WHERE report = 'branch'),
tabs AS (SELECT tab, min(tab_order) AS o FROM tab_routes WHERE report = 'branch' GROUP BY tab),
ordered AS (SELECT tab, row_number() OVER (ORDER BY o, tab)::INTEGER AS position FROM tabs)
SELECT 'All Center' AS tab, 0 AS position, (SELECT count(*) FROM detail) AS rows
UNION ALL SELECT o.tab, o.position, (SELECT count(*) FROM detail JOIN routes ON routes.value = detail.branch WHERE routes.tab = o.tab)
FROM ordered o
UNION ALL SELECT 'Summary', (SELECT count(*) FROM tabs)::INTEGER + 1, (SELECT count(DISTINCT branch) FROM detail)
