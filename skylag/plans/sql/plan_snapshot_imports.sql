SELECT dir_path, kind, snapshot_no, row_number() OVER (PARTITION BY kind ORDER BY age DESC)::INT AS seq_no,
    (SELECT count(*) FROM csv_lines WHERE dir_path = folder.dir_path) AS data_lines,
    kind = 'group3_2' OR seq_no % 4 = 1 OR age = 1 AS to_import
FROM numbered_folders folder
