-- The folders of the landing area. The newest of each kind has age 1.
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY snapshot_no DESC, dir_path DESC) AS age
FROM (
    SELECT DISTINCT dir_path,
        regexp_extract(dir_path, '(group2_[123]|group3_2)\.[0-9]{1,18}$', 1) AS kind,
        try_cast(regexp_extract(dir_path, '[0-9]+$') AS BIGINT) AS snapshot_no
    FROM snapshot_files
)
WHERE kind <> ''
