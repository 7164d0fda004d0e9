WITH names AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS column_name
    FROM (SELECT file_id, string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ';') AS fields
          FROM export_lines WHERE line_no = 1)
), texts AS (
    SELECT file_id, generate_subscripts(fields, 1) AS field_no, nullif(unnest(fields), '') AS text
    FROM (SELECT file_id, string_split(line_text, ';') AS fields FROM data_lines)
), counted AS (
    SELECT names.*, count(text) AS value_count,
           value_count - count(*) FILTER (
               regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(text AS DOUBLE))) AS text_count,
           bool_or(regexp_matches(text, '[.eE]')) AS fractional
    FROM names LEFT JOIN texts USING (file_id, field_no)
    GROUP BY names.file_id, names.field_no, column_name
)
SELECT file_id, field_no, column_name,
       CASE WHEN value_count = 0 OR text_count > 0 THEN 'string'
            WHEN fractional THEN 'double'
            ELSE 'integer' END AS inferred_type,
       value_count, text_count
FROM counted
