WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
s AS (SELECT graph_id, a AS u, b AS v, count(*) AS support FROM (
  SELECT graph_id, u AS a, v AS b FROM tri UNION ALL SELECT graph_id, u, w FROM tri UNION ALL SELECT graph_id, v, w FROM tri) GROUP BY 1, 2, 3)
SELECT c.graph_id, c.u, c.v, coalesce(s.support, 0)::BIGINT AS support FROM canon c LEFT JOIN s USING (graph_id, u, v)
