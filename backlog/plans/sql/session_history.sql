-- Per session over all exports: first/last export, exports, students, open on the latest export.
SELECT teacher, class_type, date, start_time, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS exports, count(DISTINCT code) AS students,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM pending_rows) AS "open"
FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment' GROUP BY teacher, class_type, date, start_time
