WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), b AS (SELECT port, batch_id, count(*) AS n_items FROM items GROUP BY 1, 2),
adm AS (SELECT s.spec_id, b.port, b.batch_id, b.n_items,
  coalesce(sum(b.n_items) OVER (PARTITION BY s.spec_id ORDER BY b.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before, s.max_items
  FROM b JOIN sketch_specs s ON s.port = b.port),
acc AS (SELECT * FROM adm WHERE max_items IS NULL OR before < max_items),
sf AS (SELECT a.spec_id, i.item, count(*) AS freq FROM acc a JOIN items i ON i.port = a.port AND i.batch_id = a.batch_id
  JOIN sketch_specs s ON s.spec_id = a.spec_id WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2), rows AS (
  SELECT s.spec_id, h.row_id, s.width, h.a, h.b, h.c3, h.c2, h.c1, h.c0
  FROM sketch_specs s JOIN hash_coeffs h ON h.row_id < s.depth), probes AS (
  SELECT f.spec_id, f.item, f.freq, r.row_id, (((r.a) * (((f.item) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.width)) AS bucket,
         (1 - 2 * (((((r.c3 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c2) % 2147483647) * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c1) % 2147483647 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c0) % 2147483647 % 2)) AS sign
  FROM sf f JOIN rows r ON f.spec_id = r.spec_id), cells AS (SELECT spec_id, row_id, bucket, sum(sign * freq) AS counter FROM probes GROUP BY 1, 2, 3), est AS (
  SELECT p.spec_id, p.item, p.freq, median(CAST(p.sign * coalesce(c.counter, 0) AS DOUBLE)) AS estimate
  FROM probes p LEFT JOIN cells c USING (spec_id, row_id, bucket) GROUP BY 1, 2, 3),
l AS (SELECT spec_id, sum(freq) AS l FROM sf GROUP BY 1)
SELECT CAST(e.spec_id AS INTEGER) AS spec_id, e.item, e.freq::BIGINT AS freq, e.estimate FROM est e JOIN l USING (spec_id) WHERE e.estimate >= 0.01 * l.l
