-- Detail rows per area and age band at 2024-03-25.
WITH r AS (SELECT * FROM pending_rows WHERE snapshot_date = DATE '2024-03-25'),
firsts AS (
  SELECT teacher, class_type, date, start_time, min(file_name || chr(1) || lpad(line_no::VARCHAR, 20, '0')) AS src
  FROM r GROUP BY ALL),
kept AS (SELECT * FROM firsts WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'),
norm AS (SELECT *, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM kept),
named AS (SELECT coalesce(a.canonical, n) AS teacher, class_type, strptime(date, '%d %b %Y')::DATE AS date, start_time, src
          FROM norm LEFT JOIN name_aliases a ON a.alias = norm.n),
roster_m AS (SELECT * FROM roster WHERE roster_month = '2024-02'),
enriched AS (
  SELECT named.*, m.teacher_position, m.teacher_center, m.teacher_area
  FROM named LEFT JOIN roster_m m ON named.teacher = m.coco_teacher_name),
numbered AS (
  SELECT (row_number() OVER (ORDER BY teacher_area ASC NULLS LAST, teacher_center ASC NULLS LAST,
          teacher ASC NULLS LAST, date ASC NULLS LAST, src ASC) - 1) AS row_no, *
  FROM enriched),
detail AS (
  SELECT row_no, teacher, date, start_time, class_type, teacher_position, teacher_center, teacher_area,
         DATE '2024-03-25' AS date_exported
  FROM numbered
  WHERE (teacher || ' ' || strftime(date, '%d %b %Y') || ' ' || start_time || ' ' || class_type) IS NULL
     OR (teacher || ' ' || strftime(date, '%d %b %Y') || ' ' || start_time || ' ' || class_type)
        NOT IN (SELECT label FROM closed_sessions)),
aged AS (SELECT teacher_area, datediff('day', date, DATE '2024-03-25') AS a FROM detail)
SELECT teacher_area, CASE WHEN a < 0 THEN 'future' WHEN a <= 7 THEN '0-7' WHEN a <= 30 THEN '8-30' WHEN a <= 90 THEN '31-90'
  WHEN a <= 365 THEN '91-365' WHEN a > 365 THEN 'over 365' END AS band, count(*) AS sessions
FROM aged GROUP BY ALL
