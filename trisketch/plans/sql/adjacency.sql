WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), deg AS (
  SELECT graph_id, x AS vertex, count(*) AS degree, min(o) AS min_neighbor, max(o) AS max_neighbor
  FROM (SELECT graph_id, u AS x, v AS o FROM canon UNION ALL SELECT graph_id, v, u FROM canon) GROUP BY 1, 2)
SELECT graph_id, vertex, degree::BIGINT AS degree, min_neighbor, max_neighbor FROM deg
