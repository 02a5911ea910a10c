WITH lines AS (
    SELECT line_id, file_name, status, list_value(*COLUMNS(* EXCLUDE (line_id, file_name, status, id))) AS cells, id
    FROM {{steps/checked_lines}}
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY status, id, cells ORDER BY line_id) AS nth FROM lines
)
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (status = 'ignored') AS n_ignored,
    count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (status = 'bad_value') AS n_bad_value,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    count(*) FILTER (status = 'accepted' AND list_count(cells) < len(cells)) AS n_incomplete,
    count(*) FILTER (status = 'accepted' AND nth > 1) AS n_duplicates
FROM numbered
GROUP BY file_name
