WITH canon AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT graph_id, u, v FROM canon
