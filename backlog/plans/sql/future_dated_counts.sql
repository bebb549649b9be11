-- Per export date: sessions dated after it and the longest lead in days.
WITH s AS (SELECT DISTINCT snapshot_date, teacher, class_type, date, start_time FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'),
leads AS (SELECT snapshot_date, datediff('day', snapshot_date, CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END) AS lead FROM s WHERE (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL))
SELECT snapshot_date, count(*) AS sessions, max(lead)::INTEGER AS max_lead_days FROM leads WHERE lead > 0 GROUP BY snapshot_date
