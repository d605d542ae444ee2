WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
runs AS (SELECT g.graph_id, c.colors, h.row_id AS repetition, h.a, h.b FROM (SELECT DISTINCT graph_id FROM edges) g
  CROSS JOIN (VALUES (1), (2), (4), (8), (16)) c(colors) JOIN hash_coeffs h ON h.row_id < 5),
rt AS (SELECT r.graph_id, r.colors, r.repetition, r.colors * r.colors * count(t.u) AS estimate FROM runs r LEFT JOIN tri t ON t.graph_id = r.graph_id
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.v) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.w) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
  GROUP BY 1, 2, 3),
m AS (SELECT graph_id, colors, median(CAST(estimate AS DOUBLE)) AS median_estimate FROM rt GROUP BY 1, 2),
ex AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY 1)
SELECT m.graph_id, CAST(m.colors AS INTEGER) AS colors, coalesce(ex.n, 0)::BIGINT AS exact, m.median_estimate,
  CASE WHEN coalesce(ex.n, 0) <> 0 THEN abs(m.median_estimate - ex.n) / ex.n END AS rel_error
FROM m LEFT JOIN ex USING (graph_id)
