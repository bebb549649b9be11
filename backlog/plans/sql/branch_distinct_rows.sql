-- Branch report rows of 2024-03-25: whole-row distinct per channel projection.
SELECT DISTINCT channel, teacher, class_type, CASE WHEN channel = 'online' THEN service_type END AS service_type,
       date, start_time, level_unit
FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'
