-- Distinct session date texts of 2024-03-25 and the days they name.
SELECT DISTINCT date AS date_text, strptime(date, '%d %b %Y')::DATE AS date FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'
