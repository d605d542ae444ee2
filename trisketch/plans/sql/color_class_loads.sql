WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
ends AS (SELECT DISTINCT graph_id, x FROM (SELECT graph_id, u AS x FROM canon UNION ALL SELECT graph_id, v FROM canon)),
vc AS (SELECT e.graph_id, (((h.a) * (((e.x) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) AS color, count(*) AS n FROM ends e CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h GROUP BY 1, 2),
ec AS (SELECT c.graph_id, (((h.a) * (((c.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) AS color, count(*) AS n FROM canon c CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h
  WHERE (((h.a) * (((c.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) = (((h.a) * (((c.v) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) GROUP BY 1, 2),
grid AS (SELECT graph_id, CAST(k AS INTEGER) AS color FROM (SELECT DISTINCT graph_id FROM edges) CROSS JOIN range(4) t(k))
SELECT g.graph_id, g.color, coalesce(vc.n, 0)::BIGINT AS n_vertices, coalesce(ec.n, 0)::BIGINT AS n_edges
FROM grid g LEFT JOIN vc USING (graph_id, color) LEFT JOIN ec USING (graph_id, color)
