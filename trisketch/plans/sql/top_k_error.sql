WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), sf AS (
  SELECT s.spec_id, i.item, count(*) AS freq FROM items i JOIN sketch_specs s ON i.port = s.port
  WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2), rows AS (
  SELECT s.spec_id, h.row_id, s.width, h.a, h.b, h.c3, h.c2, h.c1, h.c0
  FROM sketch_specs s JOIN hash_coeffs h ON h.row_id < s.depth), probes AS (
  SELECT f.spec_id, f.item, f.freq, r.row_id, (((r.a) * (((f.item) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.width)) AS bucket,
         (1 - 2 * (((((r.c3 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c2) % 2147483647) * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c1) % 2147483647 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c0) % 2147483647 % 2)) AS sign
  FROM sf f JOIN rows r ON f.spec_id = r.spec_id), cells AS (SELECT spec_id, row_id, bucket, sum(sign * freq) AS counter FROM probes GROUP BY 1, 2, 3), est AS (
  SELECT p.spec_id, p.item, p.freq, median(CAST(p.sign * coalesce(c.counter, 0) AS DOUBLE)) AS estimate
  FROM probes p LEFT JOIN cells c USING (spec_id, row_id, bucket) GROUP BY 1, 2, 3), topk AS (
  SELECT spec_id, item, freq, row_number() OVER (PARTITION BY spec_id ORDER BY freq DESC, item) AS rnk FROM sf),
top AS (SELECT t.* FROM topk t JOIN sketch_specs s USING (spec_id) WHERE t.rnk <= s.top_k),
e AS (SELECT t.spec_id, count(*) AS k_used, sum(abs(t.freq - est.estimate) / t.freq) AS s FROM top t JOIN est USING (spec_id, item) GROUP BY 1)
SELECT CAST(s.spec_id AS INTEGER) AS spec_id, CAST(s.top_k AS INTEGER) AS k, CAST(coalesce(e.k_used, 0) AS INTEGER) AS k_used,
  coalesce(e.s, 0.0) / s.top_k AS avg_rel_error FROM sketch_specs s LEFT JOIN e USING (spec_id)
