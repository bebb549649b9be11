-- Per export date: area report status and its figures, roster of the month before, as-of the date.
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
routes AS (SELECT DISTINCT value, tab FROM tab_routes WHERE report = 'area'),
figures AS (
  SELECT snapshot_date, count(*) AS detail_rows,
         count(DISTINCT CASE WHEN teacher_area IS NULL THEN teacher END) AS unmapped,
         count(*) FILTER (WHERE tab IS NULL) AS unrouted
  FROM d LEFT JOIN routes ON routes.value = d.teacher_area GROUP BY snapshot_date),
summ AS (
  SELECT snapshot_date, count(DISTINCT {'a': teacher_area, 't': teacher}) AS summary_rows FROM d
  WHERE teacher NOT IN (SELECT teacher FROM resigned_teachers) AND datediff('day', date, snapshot_date) <= 365
    AND teacher_area IS NOT NULL AND teacher IS NOT NULL
  GROUP BY snapshot_date),
final AS (
  SELECT st.snapshot_date,
         coalesce(st.status, CASE WHEN coalesce(f.unmapped, 0) > 0 OR coalesce(f.unrouted, 0) > 0 THEN 'blocked' ELSE 'written' END) AS status,
         coalesce(f.detail_rows, 0) AS detail_rows, coalesce(sm.summary_rows, 0) AS summary_rows,
         coalesce(f.unmapped, 0) AS unmapped, coalesce(f.unrouted, 0) AS unrouted
  FROM status st LEFT JOIN figures f ON f.snapshot_date = st.snapshot_date LEFT JOIN summ sm ON sm.snapshot_date = st.snapshot_date)
SELECT snapshot_date, status,
       CASE WHEN status IN ('blocked', 'written') THEN detail_rows END AS detail_rows,
       CASE WHEN status IN ('blocked', 'written') THEN summary_rows END AS summary_rows,
       CASE WHEN status IN ('blocked', 'written') THEN unmapped END AS unmapped,
       CASE WHEN status IN ('blocked', 'written') THEN unrouted END AS unrouted
FROM final
