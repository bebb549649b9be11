-- Per alias entry: rows and sessions it rewrote and the last export date.
WITH k AS (SELECT *, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'),
used AS (SELECT n, count(*) AS rows, count(DISTINCT {'t': teacher, 'c': class_type, 'd': date, 's': start_time}) AS sessions,
                max(snapshot_date) AS last_seen FROM k GROUP BY n)
SELECT a.alias, a.canonical, coalesce(u.rows, 0) AS rows, coalesce(u.sessions, 0) AS sessions, u.last_seen
FROM name_aliases a LEFT JOIN used u ON u.n = a.alias
