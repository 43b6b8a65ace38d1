SELECT feed_id, release_no, file_name, line_no, reason, line
FROM parsed_records
WHERE reason IS NOT NULL
