-- Export lines whose session date text names no real day in the export format.
SELECT DISTINCT snapshot_date, file_name, line_no, date FROM pending_rows WHERE NOT coalesce((regexp_full_match(date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}') AND try_strptime(date, '%d %b %Y') IS NOT NULL), false)
