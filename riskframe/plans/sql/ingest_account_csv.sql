SELECT * EXCLUDE (status, file_name) FROM {{steps/checked_lines}} WHERE status = 'accepted'
