SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, data_lines
FROM (SELECT file_id, count(*) AS data_lines, list((line_no, line_text) ORDER BY line_no) AS content
      FROM data_lines
      GROUP BY file_id)
QUALIFY file_id <> original_file_id
