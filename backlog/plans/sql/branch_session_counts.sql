-- Branch report summary of 2024-03-25: distinct rows per branch.
WITH d AS (
  SELECT DISTINCT channel, teacher, class_type, CASE WHEN channel = 'online' THEN service_type END AS service_type,
         date, start_time, level_unit
  FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'),
t AS (SELECT *, regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t FROM d),
b AS (SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t, branch FROM branch_roster)
SELECT coalesce(b.branch, 'Other') AS branch, count(*) AS sessions
FROM t LEFT JOIN b ON t.t = b.t GROUP BY ALL
