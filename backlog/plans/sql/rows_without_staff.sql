-- Export rows of 2024-03-25 that are not staff appointments (missing class types kept).
SELECT file_name, line_no, class_type FROM pending_rows
WHERE snapshot_date = DATE '2024-03-25' AND class_type IS DISTINCT FROM 'Staff Appointment'
