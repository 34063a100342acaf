SELECT file_id, line_no, reason, line FROM {{checked_lines}} WHERE reason IS NOT NULL
