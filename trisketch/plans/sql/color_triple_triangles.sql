WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
tc AS (SELECT t.graph_id, (((h.a) * (((t.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (3)) AS x, (((h.a) * (((t.v) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (3)) AS y, (((h.a) * (((t.w) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (3)) AS z FROM tri t CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h)
SELECT graph_id, CAST(least(x, y, z) AS INTEGER) AS c1, CAST(x + y + z - least(x, y, z) - greatest(x, y, z) AS INTEGER) AS c2,
  CAST(greatest(x, y, z) AS INTEGER) AS c3, count(*)::BIGINT AS triangles FROM tc GROUP BY 1, 2, 3, 4
