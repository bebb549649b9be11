-- Export rows of 2024-03-25 projected to the branch report's offline columns.
SELECT teacher, class_type, date, start_time, level_unit FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'
