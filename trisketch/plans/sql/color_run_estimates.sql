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
  FROM runs r JOIN run_tri t USING (run_id, repetition))
SELECT CAST(run_id AS INTEGER) AS run_id, CAST(repetition AS INTEGER) AS repetition, graph_id, CAST(colors AS INTEGER) AS colors, estimate::BIGINT AS estimate FROM run_est
