-- Product-limit estimate of the days until a session's results are entered, per class type.
WITH s AS (SELECT teacher, class_type, date, start_time, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
           FROM pending_rows WHERE teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment' GROUP BY ALL),
dates AS (SELECT DISTINCT snapshot_date FROM pending_rows),
w AS (SELECT class_type, first_seen, last_seen, (SELECT min(snapshot_date) FROM dates WHERE snapshot_date > last_seen) AS done FROM s
      WHERE first_seen > (SELECT min(snapshot_date) FROM dates)),
d AS (SELECT class_type, datediff('day', first_seen, coalesce(done, last_seen))::INT AS days, done IS NOT NULL AS resolved FROM w),
g AS (SELECT class_type, days, (SELECT count(*) FROM d x WHERE x.class_type IS NOT DISTINCT FROM d.class_type AND x.days >= d.days) AS at_risk,
             count(*) AS resolved FROM d WHERE resolved GROUP BY ALL)
SELECT class_type, days, at_risk, resolved,
       (SELECT product(1 - x.resolved / x.at_risk) FROM g x WHERE x.class_type IS NOT DISTINCT FROM g.class_type AND x.days <= g.days) AS still_open
FROM g
