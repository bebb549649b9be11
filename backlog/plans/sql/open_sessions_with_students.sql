-- Open sessions of one export date by cleaned teacher, with their distinct students, nulls last.
WITH names AS (
  SELECT raw_teacher, coalesce(a.canonical, n) AS clean FROM (
    SELECT raw_teacher, trim(regexp_replace(regexp_replace(array_to_string(list_transform(regexp_extract_all(raw_teacher, '([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)', 1), lambda w: upper(w[1]) || lower(w[2:])), ''), '\([^\n]+\)', '', 'g'), '[\s\p{Z}\x0B\x1C-\x1F\x85]+', ' ', 'g')) AS n FROM (SELECT DISTINCT teacher AS raw_teacher FROM pending_rows WHERE teacher IS NOT NULL)
  ) x LEFT JOIN name_aliases a ON a.alias = x.n),
r AS (SELECT DISTINCT names.clean AS teacher, date, start_time, class_type, code, first_name, last_name
      FROM pending_rows p JOIN names ON names.raw_teacher = p.teacher
      WHERE snapshot_date = DATE '2024-03-25' AND class_type IS DISTINCT FROM 'Staff Appointment')
SELECT teacher, date, start_time, class_type,
       list({'code': code, 'first_name': first_name, 'last_name': last_name}
            ORDER BY code NULLS LAST, first_name NULLS LAST, last_name NULLS LAST) AS students
FROM r WHERE coalesce(teacher || ' ' || date || ' ' || start_time || ' ' || class_type NOT IN (SELECT label FROM closed_sessions), true)
GROUP BY ALL
