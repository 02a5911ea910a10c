SELECT * EXCLUDE (status) FROM {{steps/checked_lines}} WHERE status = 'accepted'
