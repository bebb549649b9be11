-- Roster rows whose area is missing or no area tab value.
SELECT roster_month, coco_teacher_name, teacher_area, CASE WHEN teacher_area IS NULL THEN 'missing' ELSE 'unknown' END AS problem,
       count(*) AS entries
FROM roster WHERE teacher_area IS NULL OR teacher_area NOT IN (SELECT value FROM tab_routes WHERE report = 'area')
GROUP BY ALL
