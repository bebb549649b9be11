-- Export rows of 2024-03-25 without the student and service columns.
SELECT snapshot_date, file_name, line_no, channel, teacher, class_type, date, start_time, center_name FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'
