-- Status and first failing check of every play-log line.
WITH cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                        chr(13) || '$', '') AS t
  FROM log_lines
), fields AS (
  SELECT *, string_split(t, chr(9)) AS fs FROM cleaned
), checked AS (
  SELECT file_name, line_no, CASE
    WHEN t = '' THEN 'empty'
    WHEN fs[1] = 'userid' THEN 'header'
    WHEN len(fs) <> 6 THEN 'field_count'
    WHEN len(list_filter(fs, lambda x: starts_with(x, '"') AND (NOT ends_with(x, '"') OR x = '"'))) > 0 THEN 'bad_quote'
    WHEN NOT regexp_matches(fs[2], '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
         OR try_cast(fs[2] AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
    WHEN fs[1] = '' OR fs[2] = '' OR fs[5] = '' THEN 'incomplete'
  END AS reason
  FROM fields
)
SELECT file_name, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason
FROM checked
