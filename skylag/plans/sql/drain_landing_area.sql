WITH finished AS (
    SELECT *, kind = 'group3_2' OR age = min(age) OVER (PARTITION BY kind) AS imported
    FROM numbered_folders
    WHERE dir_path IN (SELECT dir_path FROM snapshot_files WHERE file_name = '_SUCCESS')
), suppliers AS (
    SELECT dir_path FROM snapshot_means JOIN finished USING (kind, age) WHERE imported
    UNION ALL
    SELECT arg_min(dir_path, age)
    FROM csv_lines SEMI JOIN finished USING (dir_path)
    WHERE kind = 'group3_2' AND len(f) = 8 AND f[1] <> ''
        AND list_count([try_cast(regexp_extract(each, '^-?[0-9]+$') AS INT) FOR each IN [f[2], f[7], f[8]]]) = 3
    GROUP BY f[1]
)
SELECT dir_path,
    CASE WHEN numbered_folders.kind IS NULL THEN 'foreign' WHEN imported IS NULL THEN 'waiting'
        WHEN imported THEN 'imported' ELSE 'superseded' END AS outcome,
    (SELECT count(*) FROM suppliers WHERE suppliers.dir_path = folders.dir_path) AS table_rows,
    imported IS NOT NULL AS cleared
FROM (SELECT DISTINCT dir_path FROM snapshot_files) AS folders
LEFT JOIN numbered_folders USING (dir_path)
LEFT JOIN finished USING (dir_path)
