-- Detail rows and teachers per area for every export date, roster of the month before.
WITH names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
s AS (SELECT DISTINCT snapshot_date, teacher, class_type, date, start_time FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'),
c AS (SELECT s.snapshot_date, names.clean AS teacher, class_type, s.date AS date_text, CASE WHEN (regexp_full_match(s.date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(s.date, '%d %b %Y') IS NOT NULL) THEN strptime(s.date, '%d %b %Y')::DATE END AS date, start_time,
             strftime(s.snapshot_date - INTERVAL 1 MONTH, '%Y-%m') AS roster_month
      FROM s JOIN names ON names.raw_teacher = s.teacher),
usable AS (SELECT * FROM c
           WHERE roster_month IN (SELECT roster_month FROM roster)
             AND snapshot_date NOT IN (SELECT snapshot_date FROM c WHERE date IS NULL)),
e AS (SELECT usable.*, r.teacher_area FROM usable
      LEFT JOIN roster r ON r.roster_month = usable.roster_month AND r.coco_teacher_name = usable.teacher),
d AS (SELECT * FROM e
      WHERE (teacher || ' ' || strftime(date, '%d %b %Y') || ' ' || start_time || ' ' || class_type) IS NULL
         OR (teacher || ' ' || strftime(date, '%d %b %Y') || ' ' || start_time || ' ' || class_type) NOT IN (SELECT label FROM closed_sessions))
SELECT snapshot_date, teacher_area, count(*) AS sessions, count(DISTINCT teacher) AS teachers FROM d GROUP BY ALL
