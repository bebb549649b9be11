-- Each row content with every unbroken run of export dates that list it.
WITH dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place FROM (SELECT DISTINCT snapshot_date FROM pending_rows)),
held AS (SELECT DISTINCT channel, teacher, class_type, date, start_time, level_unit, service_type, first_name, last_name, code, center_name,
                snapshot_date, place FROM pending_rows JOIN dates USING (snapshot_date)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY channel, teacher, class_type, date, start_time, level_unit, service_type,
                first_name, last_name, code, center_name ORDER BY place) AS run FROM held)
SELECT channel, teacher, class_type, date, start_time, level_unit, service_type, first_name, last_name, code, center_name,
       min(snapshot_date) AS first_export, max(snapshot_date) AS last_export, count(*) AS exports
FROM runs GROUP BY channel, teacher, class_type, date, start_time, level_unit, service_type, first_name, last_name, code, center_name, run
