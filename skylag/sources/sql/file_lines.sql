SELECT * FROM parsed_lines WHERE file_name IS NOT NULL
