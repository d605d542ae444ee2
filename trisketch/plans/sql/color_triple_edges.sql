WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
rep AS (
  SELECT graph_id, least(cu, cv, i) AS c1, cu + cv + i - least(cu, cv, i) - greatest(cu, cv, i) AS c2, greatest(cu, cv, i) AS c3, u, v
  FROM (SELECT graph_id, e.u, e.v, (((h.a) * (((e.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (3)) AS cu, (((h.a) * (((e.v) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (3)) AS cv, k.i
        FROM canon e CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h CROSS JOIN range(3) k(i)))
SELECT graph_id, CAST(c1 AS INTEGER) AS c1, CAST(c2 AS INTEGER) AS c2, CAST(c3 AS INTEGER) AS c3, count(*)::BIGINT AS n_edges FROM rep GROUP BY 1, 2, 3, 4
