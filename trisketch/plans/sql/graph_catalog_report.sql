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
pairs AS (
  SELECT e.graph_id, e.src, e.dst FROM edges e
  WHERE e.src IS NOT NULL AND e.dst IS NOT NULL AND e.graph_id NOT IN (SELECT graph_id FROM graphs WHERE source = 'file')
  UNION ALL
  SELECT l.graph_id, l.src, l.dst FROM lines l WHERE l.reason IS NULL AND l.graph_id IN (SELECT graph_id FROM graphs WHERE source = 'file')),
canon AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM pairs WHERE src <> dst),
tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v), deg AS (
  SELECT graph_id, x AS vertex, count(*) AS degree, min(o) AS min_neighbor, max(o) AS max_neighbor
  FROM (SELECT graph_id, u AS x, v AS o FROM canon UNION ALL SELECT graph_id, v, u FROM canon) GROUP BY 1, 2),
cat AS (SELECT graph_id, name, source FROM graphs
  UNION ALL SELECT DISTINCT graph_id, NULL, NULL FROM edges WHERE graph_id NOT IN (SELECT graph_id FROM graphs))
SELECT cat.graph_id, cat.name, cat.source,
  (SELECT count(*) FROM pairs p WHERE p.graph_id = cat.graph_id)::BIGINT AS n_edge_rows,
  (SELECT count(*) FROM canon c WHERE c.graph_id = cat.graph_id)::BIGINT AS n_canonical,
  (SELECT count(*) FROM deg d WHERE d.graph_id = cat.graph_id)::BIGINT AS n_vertices,
  coalesce((SELECT max(degree) FROM deg d WHERE d.graph_id = cat.graph_id), 0)::BIGINT AS max_degree,
  (SELECT count(*) FROM tri t WHERE t.graph_id = cat.graph_id)::BIGINT AS triangles
FROM cat
