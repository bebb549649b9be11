-- Teachers who joined, left or changed area between consecutive roster months.
WITH months AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT roster_month AS m FROM roster)),
per AS (SELECT roster_month, coco_teacher_name,
               coalesce(list_sort(list_distinct(list(teacher_area) FILTER (WHERE teacher_area IS NOT NULL))), []::VARCHAR[]) AS areas
        FROM roster GROUP BY ALL),
cur AS (SELECT months.m, per.coco_teacher_name, per.areas FROM months JOIN per ON per.roster_month = months.m WHERE months.p IS NOT NULL),
prev AS (SELECT months.m, per.coco_teacher_name, per.areas FROM months JOIN per ON per.roster_month = months.p),
paired AS (
  SELECT coalesce(cur.m, prev.m) AS roster_month, coalesce(cur.coco_teacher_name, prev.coco_teacher_name) AS coco_teacher_name,
         prev.areas AS areas_before, cur.areas AS areas_after
  FROM cur FULL JOIN prev ON cur.m = prev.m AND cur.coco_teacher_name = prev.coco_teacher_name),
labelled AS (
  SELECT *, CASE WHEN areas_before IS NULL THEN 'joined' WHEN areas_after IS NULL THEN 'left'
                 WHEN areas_before <> areas_after THEN 'moved' END AS change FROM paired)
SELECT roster_month, coco_teacher_name, change, coalesce(areas_before, []::VARCHAR[]) AS areas_before,
       coalesce(areas_after, []::VARCHAR[]) AS areas_after
FROM labelled WHERE change IS NOT NULL
