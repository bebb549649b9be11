-- Sessions of 2024-03-25 per number of distinct students.
WITH s AS (SELECT teacher, class_type, date, start_time, count(DISTINCT code) AS students
           FROM pending_rows WHERE snapshot_date = DATE '2024-03-25' GROUP BY ALL)
SELECT students, count(*) AS sessions FROM s GROUP BY students
