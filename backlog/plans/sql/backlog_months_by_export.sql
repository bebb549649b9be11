-- Per export date, sessions per calendar month of the session date.
WITH s AS (SELECT DISTINCT snapshot_date, teacher, class_type, date, start_time FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment')
SELECT snapshot_date, last_day(CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END) AS month, count(*) AS sessions FROM s WHERE (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) GROUP BY ALL
