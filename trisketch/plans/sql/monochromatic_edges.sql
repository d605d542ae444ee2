WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT c.graph_id, CAST((((h.a) * (((c.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) AS INTEGER) AS color, c.u, c.v FROM canon c CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h
WHERE (((h.a) * (((c.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) = (((h.a) * (((c.v) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4))
