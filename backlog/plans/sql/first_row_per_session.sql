-- First export row per raw session key on 2024-03-25, with distinct student count.
WITH r AS (SELECT * FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY teacher, class_type, date, start_time ORDER BY file_name, line_no) AS rn,
         count(DISTINCT code) OVER (PARTITION BY teacher, class_type, date, start_time) AS students
  FROM r)
SELECT teacher, class_type, date, start_time, file_name, line_no, center_name, students
FROM ranked WHERE rn = 1
