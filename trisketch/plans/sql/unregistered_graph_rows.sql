SELECT e.graph_id, CASE WHEN g.graph_id IS NULL THEN 'unregistered' ELSE 'wrong_source' END AS problem, count(*)::BIGINT AS n_rows
FROM edges e LEFT JOIN graphs g USING (graph_id)
WHERE g.graph_id IS NULL OR g.source <> 'table' GROUP BY 1, 2
