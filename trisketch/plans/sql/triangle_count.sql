WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
ids AS (SELECT graph_id FROM graphs WHERE source = 'table' UNION SELECT DISTINCT graph_id FROM edges)
SELECT ids.graph_id, (SELECT count(*) FROM tri WHERE tri.graph_id = ids.graph_id)::BIGINT AS triangles FROM ids
