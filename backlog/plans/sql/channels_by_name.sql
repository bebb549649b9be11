-- Offline and online session rows of 2024-03-25 stacked by column name.
SELECT DISTINCT channel, teacher, class_type, date, start_time, level_unit, NULL::VARCHAR AS service_type
FROM pending_rows WHERE snapshot_date = DATE '2024-03-25' AND channel = 'offline'
UNION ALL
SELECT DISTINCT channel, teacher, class_type, date, start_time, level_unit, service_type
FROM pending_rows WHERE snapshot_date = DATE '2024-03-25' AND channel = 'online'
