-- Sessions, students and rows per export date and channel over the whole history.
SELECT snapshot_date, channel,
  count(DISTINCT CASE WHEN teacher IS NOT NULL AND class_type IS DISTINCT FROM 'Staff Appointment'
        THEN {'t': teacher, 'c': class_type, 'd': date, 's': start_time} END) AS sessions,
  count(DISTINCT code) AS students,
  count(*) AS rows
FROM pending_rows GROUP BY snapshot_date, channel
