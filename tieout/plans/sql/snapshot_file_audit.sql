SELECT file_name, batch_id, side, column_names, verdict,
    count(record_no) AS record_count,
    count(record_no) FILTER (cells IS NULL) AS empty_records,
    count(record_no) FILTER (len(cells) < len(column_names)) AS short_records,
    count(record_no) FILTER (len(cells) > len(column_names)) AS long_records
FROM rated_files JOIN delimited_cells USING (file_name)
GROUP BY ALL
