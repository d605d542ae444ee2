WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst), tri AS (
  SELECT e1.graph_id, e1.u AS u, e1.v AS v, e2.v AS w
  FROM canon e1 JOIN canon e2 ON e1.graph_id = e2.graph_id AND e1.v = e2.u
  JOIN canon e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
launch AS (SELECT r.* FROM color_runs r JOIN graphs g ON g.graph_id = r.graph_id AND g.source = 'table'),
color_runs_ AS (SELECT l.run_id, l.graph_id, l.colors, h.row_id AS repetition, h.a, h.b
  FROM launch l JOIN hash_coeffs h ON h.row_id < l.repetitions),
color_est AS (
  SELECT r.run_id, r.repetition, r.graph_id, r.colors, r.colors * r.colors * count(t.u) AS estimate
  FROM color_runs_ r LEFT JOIN tri t ON t.graph_id = r.graph_id
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.v) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
   AND (((r.a) * (((t.u) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors)) = (((r.a) * (((t.w) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.colors))
  GROUP BY 1, 2, 3, 4),
split_runs AS (SELECT run_id, graph_id, colors, repetition, split_salt + repetition AS salt
  FROM (SELECT l.*, unnest(range(CAST(l.repetitions AS BIGINT))) AS repetition FROM launch l)),
part_est AS (
  SELECT r.run_id, r.repetition, r.graph_id, r.colors, r.colors * r.colors * count(t.u) AS estimate
  FROM split_runs r LEFT JOIN tri t ON t.graph_id = r.graph_id
   AND ('0x' || substr(md5(CAST(r.salt AS VARCHAR) || ':' || CAST(t.u AS VARCHAR) || ':' || CAST(t.v AS VARCHAR)), 1, 8))::BIGINT % r.colors
     = ('0x' || substr(md5(CAST(r.salt AS VARCHAR) || ':' || CAST(t.u AS VARCHAR) || ':' || CAST(t.w AS VARCHAR)), 1, 8))::BIGINT % r.colors
   AND ('0x' || substr(md5(CAST(r.salt AS VARCHAR) || ':' || CAST(t.u AS VARCHAR) || ':' || CAST(t.v AS VARCHAR)), 1, 8))::BIGINT % r.colors
     = ('0x' || substr(md5(CAST(r.salt AS VARCHAR) || ':' || CAST(t.v AS VARCHAR) || ':' || CAST(t.w AS VARCHAR)), 1, 8))::BIGINT % r.colors
  GROUP BY 1, 2, 3, 4),
est AS (SELECT *, 'node_color' AS estimator FROM color_est
  UNION ALL SELECT *, 'edge_partition' AS estimator FROM part_est)
SELECT CAST(run_id AS INTEGER) AS run_id, graph_id, CAST(colors AS INTEGER) AS colors, estimator,
  CAST(count(*) AS INTEGER) AS repetitions, min(estimate)::BIGINT AS min_estimate, max(estimate)::BIGINT AS max_estimate,
  median(CAST(estimate AS DOUBLE)) AS median_estimate, stddev_pop(CAST(estimate AS DOUBLE)) AS stddev
FROM est GROUP BY run_id, graph_id, colors, estimator
