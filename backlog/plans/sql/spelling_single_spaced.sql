-- Every raw teacher spelling with each whitespace run turned into one space.
SELECT raw_teacher, regexp_replace(raw_teacher, '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g') AS value FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
