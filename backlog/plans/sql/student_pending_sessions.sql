-- Per student code on 2024-03-25: sessions, cleaned teachers and oldest session date.
WITH names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
k AS (SELECT * FROM pending_rows WHERE snapshot_date = DATE '2024-03-25' AND code IS NOT NULL AND teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment')
SELECT code, count(DISTINCT {'t': k.teacher, 'c': class_type, 'd': date, 's': start_time}) AS sessions,
       count(DISTINCT names.clean) AS teachers, min(CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END) AS oldest
FROM k JOIN names ON names.raw_teacher = k.teacher GROUP BY code
