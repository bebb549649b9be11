-- Branch-report rows of 2024-03-25 with branch, position and status; no branch means Other.
WITH d AS (
  SELECT DISTINCT channel, teacher, class_type, CASE WHEN channel = 'online' THEN service_type END AS service_type,
         date, start_time, level_unit
  FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'),
t AS (SELECT *, regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t FROM d),
b AS (SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t, branch FROM branch_roster)
SELECT t.channel, t.t AS teacher, t.class_type, t.service_type, t.date, t.start_time, t.level_unit,
       coalesce(b.branch, 'Other') AS branch, b.position, b.status
FROM t LEFT JOIN (SELECT regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$', '', 'g') AS t, branch, position, status FROM branch_roster) b ON t.t = b.t
