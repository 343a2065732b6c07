SELECT batch_id, count(*) FILTER (side = 'GL') AS gl_rows, count(*) FILTER (side <> 'GL') AS downstream_rows,
    downstream_rows > 0 AS compared
FROM staged_cells
WHERE kept_as = 'tables'
GROUP BY batch_id
