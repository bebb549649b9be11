-- Export rows of 2024-03-25 that name a teacher.
SELECT * FROM pending_rows WHERE snapshot_date = DATE '2024-03-25' AND teacher IS NOT NULL
