WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
raw AS (SELECT graph_id, count(*) AS n_rows,
  count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS n_null_rows,
  count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst) AS n_self_loops FROM edges GROUP BY 1),
nc AS (SELECT graph_id, count(*) AS n_canonical FROM canon GROUP BY 1),
nv AS (SELECT graph_id, count(DISTINCT x) AS n_vertices FROM (SELECT graph_id, u AS x FROM canon UNION ALL SELECT graph_id, v FROM canon) GROUP BY 1)
SELECT r.graph_id, r.n_rows::BIGINT AS n_rows, r.n_null_rows::BIGINT AS n_null_rows, r.n_self_loops::BIGINT AS n_self_loops,
  coalesce(nc.n_canonical, 0)::BIGINT AS n_canonical,
  (r.n_rows - r.n_null_rows - r.n_self_loops - coalesce(nc.n_canonical, 0))::BIGINT AS n_redundant,
  coalesce(nv.n_vertices, 0)::BIGINT AS n_vertices
FROM raw r LEFT JOIN nc USING (graph_id) LEFT JOIN nv USING (graph_id)
