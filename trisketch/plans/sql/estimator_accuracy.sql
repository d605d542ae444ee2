WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v), launch AS (SELECT r.* FROM color_runs r JOIN graphs g ON g.graph_id = r.graph_id AND g.source = 'table'),
runs AS (SELECT l.run_id, l.graph_id, l.colors, h.row_id AS repetition, h.a, h.b FROM launch l JOIN hash_coeffs h ON h.row_id < l.repetitions), run_tri AS (
  SELECT r.run_id, r.repetition, count(t.u) AS mono FROM runs r LEFT JOIN tri t ON t.graph_id = r.graph_id
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.v) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.w) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
  GROUP BY 1, 2),
run_est AS (SELECT r.run_id, r.repetition, r.graph_id, r.colors, r.colors * r.colors * t.mono AS estimate
  FROM runs r JOIN run_tri t USING (run_id, repetition)),
lparted AS (SELECT l.run_id, c.u, c.v, (('0x' || substr(md5(CAST(l.split_salt AS VARCHAR) || ':' || CAST(c.u AS VARCHAR) || ':' || CAST(c.v AS VARCHAR)), 1, 8))::BIGINT % (l.colors)) AS part FROM launch l JOIN canon c ON c.graph_id = l.graph_id),
ptri AS (SELECT l.run_id, count(*) AS n FROM launch l JOIN tri t ON t.graph_id = l.graph_id
  JOIN lparted p1 ON p1.run_id = l.run_id AND p1.u = t.u AND p1.v = t.v
  JOIN lparted p2 ON p2.run_id = l.run_id AND p2.u = t.u AND p2.v = t.w
  JOIN lparted p3 ON p3.run_id = l.run_id AND p3.u = t.v AND p3.v = t.w
  WHERE p1.part = p2.part AND p1.part = p3.part GROUP BY 1),
x AS (SELECT l.run_id, l.graph_id, (SELECT count(*) FROM tri t WHERE t.graph_id = l.graph_id) AS exact,
  (SELECT median(CAST(e.estimate AS DOUBLE)) FROM run_est e WHERE e.run_id = l.run_id) AS median_estimate,
  l.colors * l.colors * coalesce((SELECT n FROM ptri WHERE ptri.run_id = l.run_id), 0) AS partition_estimate
  FROM launch l)
SELECT CAST(run_id AS INTEGER) AS run_id, graph_id, exact::BIGINT AS exact, median_estimate, partition_estimate::BIGINT AS partition_estimate,
  CASE WHEN exact <> 0 THEN abs(median_estimate - exact) / exact END AS color_rel_error,
  CASE WHEN exact <> 0 THEN abs(partition_estimate - exact) / exact END AS partition_rel_error
FROM x
