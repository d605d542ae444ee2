WITH v AS (SELECT DISTINCT graph_id, x AS vertex FROM (
  SELECT graph_id, src AS x FROM edges WHERE src IS NOT NULL UNION ALL SELECT graph_id, dst FROM edges WHERE dst IS NOT NULL))
SELECT v.graph_id, v.vertex, CAST((((h.a) * (((v.vertex) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (4)) AS INTEGER) AS color FROM v CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h
