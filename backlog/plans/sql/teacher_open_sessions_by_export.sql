-- Open sessions and raw spellings per cleaned teacher and export date.
WITH names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
s AS (SELECT DISTINCT snapshot_date, teacher, class_type, date, start_time FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment')
SELECT names.clean AS teacher, snapshot_date, count(*) AS sessions, count(DISTINCT s.teacher) AS spellings
FROM s JOIN names ON names.raw_teacher = s.teacher GROUP BY ALL
