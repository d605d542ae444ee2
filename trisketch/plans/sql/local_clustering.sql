WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v), deg AS (
  SELECT graph_id, x AS vertex, count(*) AS degree, min(o) AS min_neighbor, max(o) AS max_neighbor
  FROM (SELECT graph_id, u AS x, v AS o FROM canon UNION ALL SELECT graph_id, v, u FROM canon) GROUP BY 1, 2), vt AS (SELECT graph_id, x AS vertex, count(*) AS t FROM (
  SELECT graph_id, u AS x FROM tri UNION ALL SELECT graph_id, v FROM tri UNION ALL SELECT graph_id, w FROM tri) GROUP BY 1, 2)
SELECT d.graph_id, d.vertex, d.degree::BIGINT AS degree, coalesce(vt.t, 0)::BIGINT AS triangles,
  CASE WHEN d.degree >= 2 THEN coalesce(vt.t, 0) / (d.degree * (d.degree - 1) / 2.0) END AS clustering
FROM deg d LEFT JOIN vt USING (graph_id, vertex)
