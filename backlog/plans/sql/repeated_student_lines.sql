-- Students listed on two or more distinct lines of one session on 2024-03-25.
WITH l AS (SELECT DISTINCT teacher, class_type, date, start_time, code, file_name, line_no
           FROM pending_rows WHERE snapshot_date = DATE '2024-03-25' AND code IS NOT NULL)
SELECT teacher, class_type, date, start_time, code, count(*) AS lines FROM l GROUP BY ALL HAVING count(*) >= 2
