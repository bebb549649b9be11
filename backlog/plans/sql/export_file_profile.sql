-- Rows, lines, re-deliveries, sessions, null teachers, staff lines and students per export file.
WITH per_key AS (
  SELECT snapshot_date, file_name, count(*) AS n FROM pending_rows
  GROUP BY snapshot_date, file_name, teacher, class_type, date, start_time)
SELECT p.snapshot_date, p.file_name, count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(*) - count(DISTINCT line_no) AS redelivered,
       any_value(k.sessions) AS sessions,
       count(DISTINCT CASE WHEN teacher IS NULL THEN line_no END) AS null_teacher,
       count(DISTINCT CASE WHEN class_type = 'Staff Appointment' THEN line_no END) AS staff,
       count(DISTINCT code) AS students
FROM pending_rows p
JOIN (SELECT snapshot_date, file_name, count(*) AS sessions FROM per_key GROUP BY ALL) k
  ON k.snapshot_date = p.snapshot_date AND k.file_name = p.file_name
GROUP BY p.snapshot_date, p.file_name
