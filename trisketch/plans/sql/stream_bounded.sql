WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), b AS (SELECT port, batch_id, count(*) AS n_items FROM items GROUP BY 1, 2),
adm AS (SELECT s.spec_id, b.port, b.batch_id, b.n_items,
  coalesce(sum(b.n_items) OVER (PARTITION BY s.spec_id ORDER BY b.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before, s.max_items
  FROM b JOIN sketch_specs s ON s.port = b.port),
acc AS (SELECT * FROM adm WHERE max_items IS NULL OR before < max_items),
sf AS (SELECT a.spec_id, i.item, count(*) AS freq FROM acc a JOIN items i ON i.port = a.port AND i.batch_id = a.batch_id
  JOIN sketch_specs s ON s.spec_id = a.spec_id WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2),
ln AS (SELECT spec_id, count(*) AS nb, sum(n_items) AS nt FROM acc GROUP BY 1),
mom AS (SELECT spec_id, sum(freq) AS l, count(*) AS d, sum(CAST(freq AS HUGEINT) * freq) AS f2 FROM sf GROUP BY 1)
SELECT CAST(s.spec_id AS INTEGER) AS spec_id, coalesce(ln.nb, 0)::BIGINT AS n_batches, coalesce(ln.nt, 0)::BIGINT AS n_total,
  coalesce(mom.l, 0)::BIGINT AS n_in_range, coalesce(mom.d, 0)::BIGINT AS n_distinct, coalesce(mom.f2, 0)::BIGINT AS f2
FROM sketch_specs s LEFT JOIN ln USING (spec_id) LEFT JOIN mom USING (spec_id) WHERE s.max_items IS NOT NULL
