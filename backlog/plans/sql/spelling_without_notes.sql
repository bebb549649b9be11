-- Every raw teacher spelling with bracketed notes deleted.
SELECT raw_teacher, regexp_replace(raw_teacher, '\([^\n]+\)', '', 'g') AS value FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
