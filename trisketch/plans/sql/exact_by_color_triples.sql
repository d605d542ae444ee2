WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
launch AS (SELECT r.* FROM color_runs r JOIN graphs g ON g.graph_id = r.graph_id AND g.source = 'table' WHERE r.exact_flag <> 0),
keyed AS (SELECT l.run_id, least(cu, cv, i) AS c1, cu + cv + i - least(cu, cv, i) - greatest(cu, cv, i) AS c2, greatest(cu, cv, i) AS c3
  FROM (SELECT l.run_id, (((h.a) * (((c.u) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (l.colors)) AS cu, (((h.a) * (((c.v) % 8191 + 8191) % 8191) + (h.b)) % 8191 % (l.colors)) AS cv, l.colors
        FROM launch l JOIN canon c ON c.graph_id = l.graph_id CROSS JOIN (SELECT a, b FROM hash_coeffs WHERE row_id = 0) h) l
  JOIN LATERAL (SELECT unnest(range(l.colors)) AS i) k ON true),
loads AS (SELECT run_id, c1, c2, c3, count(*) AS n FROM keyed GROUP BY 1, 2, 3, 4)
SELECT CAST(l.run_id AS INTEGER) AS run_id, l.graph_id, CAST(l.colors AS INTEGER) AS colors,
  (SELECT count(*) FROM loads WHERE loads.run_id = l.run_id)::BIGINT AS n_keys,
  coalesce((SELECT max(n) FROM loads WHERE loads.run_id = l.run_id), 0)::BIGINT AS max_key_edges,
  (SELECT count(*) FROM tri t WHERE t.graph_id = l.graph_id)::BIGINT AS triangles
FROM launch l
