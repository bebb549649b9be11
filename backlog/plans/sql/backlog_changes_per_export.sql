-- Sessions counted per area on each usable export date and the one before, and why they differ.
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
n AS (SELECT * FROM k WHERE teacher NOT IN (SELECT teacher FROM resigned_teachers) AND datediff('day', date, snapshot_date) <= 365
      AND teacher_area IS NOT NULL),
kept AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS last_date FROM status WHERE status IS NULL),
listed AS (SELECT DISTINCT snapshot_date, {'t': teacher, 'd': date, 's': start_time, 'c': class_type} AS session FROM k),
counts AS (SELECT DISTINCT snapshot_date, teacher_area, {'t': teacher, 'd': date, 's': start_time, 'c': class_type} AS session FROM n),
pairs AS (
  SELECT snapshot_date, last_date, teacher_area, session, bool_or(old) AS before, bool_or(NOT old) AS now FROM (
    SELECT kept.*, teacher_area, session, false AS old FROM kept JOIN counts USING (snapshot_date) WHERE last_date IS NOT NULL
    UNION ALL
    SELECT kept.*, teacher_area, session, true FROM kept JOIN counts ON counts.snapshot_date = kept.last_date) GROUP BY ALL),
looked AS (SELECT p.*, (p.last_date, session) IN (SELECT (snapshot_date, session) FROM listed) AS was_listed,
                  (p.snapshot_date, session) IN (SELECT (snapshot_date, session) FROM listed) AS is_listed,
                  datediff('day', session.d, p.snapshot_date) > 365 AS old FROM pairs p)
SELECT snapshot_date, teacher_area, count(*) FILTER (WHERE before) AS before,
       count(*) FILTER (WHERE NOT before AND NOT was_listed) AS added, count(*) FILTER (WHERE NOT before AND was_listed) AS moved_in,
       count(*) FILTER (WHERE NOT now AND NOT is_listed) AS resolved, count(*) FILTER (WHERE NOT now AND is_listed AND old) AS too_old,
       count(*) FILTER (WHERE NOT now AND is_listed AND NOT old) AS moved_out, count(*) FILTER (WHERE now) AS after
FROM looked GROUP BY ALL
