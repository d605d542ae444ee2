SELECT graph_id, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL)::BIGINT AS n_edges
FROM edges GROUP BY 1
