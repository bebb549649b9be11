-- Sessions first listed more than 28 days after they took place.
WITH spans AS (
  SELECT teacher, class_type, date, start_time, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         count(DISTINCT snapshot_date) AS exports
  FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment' GROUP BY ALL)
SELECT teacher, class_type, date, start_time, first_seen, datediff('day', CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END, first_seen)::INTEGER AS lag_days
FROM spans WHERE (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) AND datediff('day', CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END, first_seen) > 28
