SELECT * FROM parsed_lines WHERE msg_id IS NOT NULL
