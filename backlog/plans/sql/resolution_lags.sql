-- Per session month: resolved sessions, mean and longest wait until the export where they vanished.
WITH spans AS (
  SELECT teacher, class_type, date, start_time, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         count(DISTINCT snapshot_date) AS exports
  FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment' GROUP BY ALL),
dates AS (SELECT DISTINCT snapshot_date FROM pending_rows),
resolved AS (
  SELECT spans.*, (SELECT min(snapshot_date) FROM dates WHERE snapshot_date > spans.last_seen) AS resolved_on
  FROM spans WHERE (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) AND last_seen < (SELECT max(snapshot_date) FROM dates)),
lags AS (SELECT last_day(CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END) AS month, datediff('day', CASE WHEN (regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL) THEN strptime(date, '%d %b %Y')::DATE END, resolved_on) AS lag FROM resolved)
SELECT month, count(*) AS sessions, avg(lag) AS mean_lag_days, max(lag)::INTEGER AS max_lag_days FROM lags GROUP BY month
