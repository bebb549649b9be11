-- Names listed more than once in a roster month.
SELECT roster_month, coco_teacher_name, count(*) AS entries, count(DISTINCT teacher_area) AS areas,
       count(DISTINCT teacher_center) AS centers
FROM roster GROUP BY ALL HAVING count(*) >= 2
