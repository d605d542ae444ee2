WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), b AS (SELECT port, batch_id, count(*) AS n_items FROM items GROUP BY 1, 2),
x AS (SELECT s.spec_id, b.batch_id, b.n_items, coalesce(sum(b.n_items) OVER (PARTITION BY s.spec_id ORDER BY b.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS items_before, s.max_items
  FROM b JOIN sketch_specs s ON s.port = b.port WHERE s.max_items IS NOT NULL)
SELECT CAST(spec_id AS INTEGER) AS spec_id, batch_id, n_items::BIGINT AS n_items, items_before::BIGINT AS items_before, items_before < max_items AS accepted FROM x
