WITH n AS (SELECT count(*) AS n FROM hash_coeffs)
SELECT 'triangle' AS kind, CAST(r.run_id AS INTEGER) AS id, problem IS NULL AS ok, problem FROM (
  SELECT r.run_id, CASE WHEN r.graph_id NOT IN (SELECT graph_id FROM graphs) THEN 'unknown_graph'
    WHEN NOT (r.colors BETWEEN 1 AND 8191) THEN 'bad_colors'
    WHEN NOT (r.repetitions BETWEEN 1 AND (SELECT n FROM n)) THEN 'bad_repetitions' END AS problem FROM color_runs r) r
UNION ALL
SELECT 'sketch', CAST(spec_id AS INTEGER), problem IS NULL, problem FROM (
  SELECT spec_id, CASE WHEN NOT (depth BETWEEN 1 AND (SELECT n FROM n)) THEN 'bad_depth'
    WHEN NOT (width BETWEEN 1 AND 8191) THEN 'bad_width' WHEN range_lo > range_hi THEN 'bad_range'
    WHEN top_k < 1 THEN 'bad_top_k' WHEN max_items IS NOT NULL AND max_items < 1 THEN 'bad_max_items' END AS problem FROM sketch_specs) s
