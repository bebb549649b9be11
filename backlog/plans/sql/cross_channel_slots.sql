-- Slots of 2024-03-25 listed by both the offline and the online export.
WITH names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
s AS (SELECT DISTINCT channel, teacher, class_type, date, start_time FROM pending_rows
      WHERE snapshot_date = DATE '2024-03-25' AND teacher IS NOT NULL AND date IS NOT NULL)
SELECT names.clean AS teacher, date, start_time,
       count(*) FILTER (WHERE channel = 'offline') AS offline_sessions, count(*) FILTER (WHERE channel = 'online') AS online_sessions
FROM s JOIN names ON names.raw_teacher = s.teacher GROUP BY ALL
HAVING count(*) FILTER (WHERE channel = 'offline') > 0 AND count(*) FILTER (WHERE channel = 'online') > 0
