WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v), parted AS (SELECT graph_id, u, v, (('0x' || substr(md5(CAST(42 AS VARCHAR) || ':' || CAST(u AS VARCHAR) || ':' || CAST(v AS VARCHAR)), 1, 8))::BIGINT % (4)) AS part FROM canon),
tri_p AS (SELECT t.graph_id, p1.part FROM tri t
  JOIN parted p1 ON p1.graph_id = t.graph_id AND p1.u = t.u AND p1.v = t.v
  JOIN parted p2 ON p2.graph_id = t.graph_id AND p2.u = t.u AND p2.v = t.w
  JOIN parted p3 ON p3.graph_id = t.graph_id AND p3.u = t.v AND p3.v = t.w
  WHERE p1.part = p2.part AND p1.part = p3.part)
SELECT g.graph_id, (16 * (SELECT count(*) FROM tri_p WHERE tri_p.graph_id = g.graph_id))::BIGINT AS estimate
FROM (SELECT DISTINCT graph_id FROM edges) g
