-- Branch-report rows of 2024-03-25 numbered in channel, raw teacher, date text, start time order.
WITH d AS (SELECT DISTINCT channel, teacher, class_type, CASE WHEN channel = 'online' THEN service_type END AS service_type,
                       date, start_time, level_unit FROM pending_rows WHERE snapshot_date = DATE '2024-03-25')
SELECT channel, teacher, class_type, service_type, date, start_time, level_unit,
       row_number() OVER (ORDER BY channel NULLS LAST, teacher NULLS LAST, date NULLS LAST, start_time NULLS LAST,
                          class_type NULLS LAST, service_type NULLS LAST, level_unit NULLS LAST) - 1 AS position
FROM d
