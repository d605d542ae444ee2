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
pairs AS (SELECT graph_id, src, dst FROM lines WHERE reason IS NULL),
canon AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM pairs WHERE src <> dst),
tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
launch AS (SELECT r.* FROM color_runs r JOIN graphs g ON g.graph_id = r.graph_id AND g.source = 'file'),
runs AS (SELECT l.run_id, l.graph_id, l.colors, h.row_id AS repetition, h.a, h.b FROM launch l JOIN hash_coeffs h ON h.row_id < l.repetitions),
run_tri AS (
  SELECT r.run_id, r.repetition, count(t.u) AS mono FROM runs r LEFT JOIN tri t ON t.graph_id = r.graph_id
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.v) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.w) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
  GROUP BY 1, 2),
run_est AS (SELECT r.run_id, r.repetition, r.graph_id, r.colors, r.colors * r.colors * t.mono AS estimate
  FROM runs r JOIN run_tri t USING (run_id, repetition))
SELECT CAST(l.run_id AS INTEGER) AS run_id, l.graph_id, CASE WHEN l.exact_flag = 0 THEN 'estimate' ELSE 'exact' END AS method,
  (SELECT count(*) FROM pairs p WHERE p.graph_id = l.graph_id)::BIGINT AS n_edges, CAST(l.colors AS INTEGER) AS colors,
  CAST(l.repetitions AS INTEGER) AS repetitions,
  CASE WHEN l.exact_flag = 0 THEN (SELECT median(CAST(e.estimate AS DOUBLE)) FROM run_est e WHERE e.run_id = l.run_id)
       ELSE CAST((SELECT count(*) FROM tri t WHERE t.graph_id = l.graph_id) AS DOUBLE) END AS triangles
FROM launch l
