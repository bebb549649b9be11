-- Teachers without an area per export date, with the latest earlier roster month that gives them one.
WITH names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
s AS (SELECT DISTINCT snapshot_date, teacher, class_type, date, start_time FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'),
c AS (SELECT s.snapshot_date, names.clean AS teacher, class_type, s.date AS date_text, CASE WHEN (regexp_full_match(s.date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(s.date, '%d %b %Y') IS NOT NULL) THEN strptime(s.date, '%d %b %Y')::DATE END AS date, start_time,
             strftime(s.snapshot_date - INTERVAL 1 MONTH, '%Y-%m') AS roster_month
      FROM s JOIN names ON names.raw_teacher = s.teacher),
dates AS (SELECT DISTINCT snapshot_date, strftime(snapshot_date - INTERVAL 1 MONTH, '%Y-%m') AS roster_month FROM pending_rows),
status AS (
  SELECT snapshot_date,
         CASE WHEN roster_month NOT IN (SELECT roster_month FROM roster) THEN 'no_roster'
              WHEN snapshot_date IN (SELECT snapshot_date FROM c WHERE date_text IS NOT NULL AND date IS NULL) THEN 'bad_date'
         END AS status
  FROM dates),
e AS (SELECT c.*, r.teacher_area FROM c
      LEFT JOIN roster r ON r.roster_month = c.roster_month AND r.coco_teacher_name = c.teacher),
d AS (SELECT * FROM e
      WHERE (teacher || ' ' || strftime(date, '%d %b %Y') || ' ' || start_time || ' ' || class_type) IS NULL
         OR (teacher || ' ' || strftime(date, '%d %b %Y') || ' ' || start_time || ' ' || class_type) NOT IN (SELECT label FROM closed_sessions)),
k AS (SELECT d.* FROM d JOIN status USING (snapshot_date) WHERE status IS NULL),
missing AS (SELECT snapshot_date, roster_month, teacher, count(*) AS sessions FROM k WHERE teacher_area IS NULL GROUP BY ALL),
latest AS (SELECT m.*, (SELECT max(r.roster_month) FROM roster r WHERE r.coco_teacher_name = m.teacher
                        AND r.teacher_area IS NOT NULL AND r.roster_month <= m.roster_month) AS last_month FROM missing m)
SELECT snapshot_date, teacher, sessions, last_month,
       coalesce((SELECT list(DISTINCT r.teacher_area ORDER BY r.teacher_area) FROM roster r WHERE r.coco_teacher_name = latest.teacher
                 AND r.roster_month = latest.last_month AND r.teacher_area IS NOT NULL), []) AS areas
FROM latest
