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
  FROM typed),
files AS (
  SELECT graph_id, file_name, row_number() OVER (PARTITION BY graph_id ORDER BY file_name) AS n
  FROM (SELECT DISTINCT graph_id, file_name FROM edge_lines)),
canon AS (
  SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v, min(n) AS n
  FROM lines JOIN files USING (graph_id, file_name) WHERE reason IS NULL AND src <> dst GROUP BY 1, 2, 3),
tri AS (
  SELECT e1.graph_id, greatest(e1.n, e2.n, e3.n) AS n
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
added AS (
  SELECT f.*, (SELECT count(*) FROM canon c WHERE c.graph_id = f.graph_id AND c.n = f.n) AS new_edges,
    (SELECT count(*) FROM tri t WHERE t.graph_id = f.graph_id AND t.n = f.n) AS new_triangles
  FROM files f)
SELECT graph_id, file_name, new_edges::BIGINT AS new_edges, new_triangles::BIGINT AS new_triangles,
  (sum(new_edges) OVER w)::BIGINT AS total_edges, (sum(new_triangles) OVER w)::BIGINT AS total_triangles
FROM added WINDOW w AS (PARTITION BY graph_id ORDER BY n ROWS UNBOUNDED PRECEDING)
