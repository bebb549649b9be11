-- Distinct header lines of export files with file count, field count and online flag.
SELECT line AS header, count(*) AS files, len(string_split(line, ','))::INTEGER AS fields,
       list_contains(string_split(line, ','), 'Service Type') AS has_service_type
FROM export_lines WHERE line_no = 2 AND starts_with(file_name, 'Pending') GROUP BY line
