-- Roster rows of month 2024-02 as listed.
SELECT coco_teacher_name, teacher_position, teacher_center, teacher_area, teacher_working_days, teacher_note_1, teacher_note_2
FROM roster WHERE roster_month = '2024-02'
