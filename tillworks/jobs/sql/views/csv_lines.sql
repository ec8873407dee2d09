-- Every delivered line split into its field values.
WITH split AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_extract_all(',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                              ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS raw
    FROM order_csv_lines
)
SELECT file_name, line_no, line_text, is_header,
       regexp_full_match(raw[-1], '"([^"]|"")*') AS unclosed,
       [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
        FOR field IN raw] AS fields
FROM split
