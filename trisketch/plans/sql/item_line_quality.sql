WITH tl AS (SELECT port, batch_id, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
p AS (SELECT port, batch_id, t, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item FROM tl)
SELECT port, count(*)::BIGINT AS n_lines, count(item)::BIGINT AS n_items, (count(*) - count(item))::BIGINT AS n_invalid,
  count(*) FILTER (WHERE length(t) = 0)::BIGINT AS n_blank, count(DISTINCT CASE WHEN item IS NOT NULL THEN batch_id END)::BIGINT AS n_batches,
  min(item) AS min_item, max(item) AS max_item FROM p GROUP BY 1
