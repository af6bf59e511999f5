SELECT file_name, line_no, problem,
    if(problem = 'quoting', NULL, len(fields))::INT AS field_count, record_text
FROM ${quality/csv_records}
WHERE problem IS NOT NULL
