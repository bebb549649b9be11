-- Per export date: open, new, returning, carried and resolved sessions.
WITH s AS (SELECT DISTINCT snapshot_date, teacher, class_type, date, start_time FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM (SELECT DISTINCT snapshot_date FROM pending_rows)),
l AS (SELECT snapshot_date, lag(snapshot_date) OVER (PARTITION BY teacher, class_type, date, start_time ORDER BY snapshot_date) AS last_listed FROM s),
per AS (SELECT l.snapshot_date, count(*) AS n_open, count(*) FILTER (WHERE last_listed IS NULL) AS n_new,
               count(*) FILTER (WHERE last_listed = d.prev_date) AS n_carried
        FROM l JOIN d ON d.snapshot_date = l.snapshot_date GROUP BY l.snapshot_date)
SELECT d.snapshot_date, coalesce(p.n_open, 0) AS "open", coalesce(p.n_new, 0) AS "new",
       coalesce(p.n_open, 0) - coalesce(p.n_new, 0) - coalesce(p.n_carried, 0) AS "returning",
       coalesce(p.n_carried, 0) AS carried, coalesce(pp.n_open, 0) - coalesce(p.n_carried, 0) AS resolved
FROM d LEFT JOIN per p ON p.snapshot_date = d.snapshot_date LEFT JOIN per pp ON pp.snapshot_date = d.prev_date
