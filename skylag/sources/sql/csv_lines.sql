SELECT *, string_split(line, ',') AS f
FROM snapshot_files JOIN numbered_folders USING (dir_path)
WHERE contains(file_name, 'part')
