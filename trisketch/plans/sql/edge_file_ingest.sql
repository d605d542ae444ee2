WITH parsed AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS whole, string_split(line, ',') AS parts FROM edge_lines),
fields AS (
  SELECT *, len(parts) AS nf, trim(parts[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f1, trim(coalesce(parts[2], ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS f2 FROM parsed),
typed AS (
  SELECT *, regexp_full_match(f1, '[+-]?[0-9]+') AS ok1, regexp_full_match(f2, '[+-]?[0-9]+') AS ok2 FROM fields),
lines AS (
  SELECT file_name, line_no, graph_id, line,
    CASE WHEN length(whole) = 0 THEN 'blank'
         WHEN nf <> 2 THEN 'field_count'
         WHEN NOT (ok1 AND ok2) THEN 'not_integer'
         WHEN TRY_CAST(f1 AS BIGINT) IS NULL OR TRY_CAST(f2 AS BIGINT) IS NULL THEN 'out_of_range' END AS reason,
    CASE WHEN ok1 THEN TRY_CAST(f1 AS BIGINT) END AS src,
    CASE WHEN ok2 THEN TRY_CAST(f2 AS BIGINT) END AS dst
  FROM typed)
SELECT file_name, line_no, graph_id, src, dst FROM lines WHERE reason IS NULL
