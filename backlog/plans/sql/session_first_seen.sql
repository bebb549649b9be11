-- First export date listing each session.
SELECT teacher, class_type, date, start_time, min(snapshot_date) AS first_seen
FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment' GROUP BY teacher, class_type, date, start_time
