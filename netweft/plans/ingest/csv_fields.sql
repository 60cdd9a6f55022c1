-- Every well-quoted data line as a list of its fields, with its file's header.
SELECT file_name, lower(first_line.line_text) AS header,
       [nullif(if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:]), '')
        FOR field IN regexp_extract_all(',' || line.line_text, ',("([^"]|"")*"|[^",]*)')] AS f
FROM csv_lines AS line
JOIN csv_lines AS first_line USING (file_name)
WHERE first_line.line_no = 1 AND line.line_no > 1
  AND regexp_full_match(',' || line.line_text, '(,("([^"]|"")*"|[^",]*))+')
