WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), deg AS (
  SELECT graph_id, x AS vertex, count(*) AS degree, min(o) AS min_neighbor, max(o) AS max_neighbor
  FROM (SELECT graph_id, u AS x, v AS o FROM canon UNION ALL SELECT graph_id, v, u FROM canon) GROUP BY 1, 2),
m AS (SELECT graph_id, count(*) AS m FROM canon GROUP BY 1),
r AS (SELECT graph_id, vertex, degree, row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, vertex) AS rnk FROM deg)
SELECT r.graph_id, CAST(r.rnk AS INTEGER) AS rank, r.vertex, r.degree::BIGINT AS degree, r.degree / m.m AS share
FROM r JOIN m USING (graph_id) WHERE r.rnk <= 10
