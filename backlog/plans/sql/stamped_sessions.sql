-- Kept sessions of 2024-03-25 with their first export line and export date.
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY teacher, class_type, date, start_time ORDER BY file_name, line_no) AS rn
                FROM pending_rows WHERE snapshot_date = DATE '2024-03-25')
SELECT teacher, class_type, date, start_time, file_name, line_no, DATE '2024-03-25' AS date_exported
FROM ranked WHERE rn = 1 AND teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
