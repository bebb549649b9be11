-- Sessions of 2024-03-25 whose export center differs from the roster center.
WITH r AS (SELECT * FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY teacher, class_type, date, start_time ORDER BY file_name, line_no) AS rn FROM r),
firsts AS (SELECT * FROM ranked WHERE rn = 1 AND teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment' AND center_name IS NOT NULL),
norm AS (SELECT *, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM firsts),
named AS (SELECT coalesce(a.canonical, n) AS teacher, center_name FROM norm LEFT JOIN name_aliases a ON a.alias = norm.n)
SELECT named.teacher, m.teacher_center, named.center_name, count(*) AS sessions
FROM named JOIN roster m ON m.roster_month = '2024-02' AND m.coco_teacher_name = named.teacher AND m.teacher_center IS NOT NULL
WHERE m.teacher_center <> named.center_name GROUP BY ALL
