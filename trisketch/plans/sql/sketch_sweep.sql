WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), sweep AS (SELECT CAST(row_number() OVER (ORDER BY d, w) AS INTEGER) AS spec_id, 8886 AS port, d AS depth, w AS width, 1 AS range_lo, 200 AS range_hi, 10 AS top_k
  FROM (VALUES (1), (3), (5), (7)) dd(d) CROSS JOIN (VALUES (16), (64), (256), (1024)) ww(w)),
sf AS (SELECT s.spec_id, i.item, count(*) AS freq FROM items i JOIN sweep s ON i.port = s.port
  WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2),
rows AS (
  SELECT s.spec_id, h.row_id, s.width, h.a, h.b, h.c3, h.c2, h.c1, h.c0
  FROM sweep s JOIN hash_coeffs h ON h.row_id < s.depth), probes AS (
  SELECT f.spec_id, f.item, f.freq, r.row_id, (((r.a) * (((f.item) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.width)) AS bucket,
         (1 - 2 * (((((r.c3 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c2) % 2147483647) * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c1) % 2147483647 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c0) % 2147483647 % 2)) AS sign
  FROM sf f JOIN rows r ON f.spec_id = r.spec_id), cells AS (SELECT spec_id, row_id, bucket, sum(sign * freq) AS counter FROM probes GROUP BY 1, 2, 3), est AS (
  SELECT p.spec_id, p.item, p.freq, median(CAST(p.sign * coalesce(c.counter, 0) AS DOUBLE)) AS estimate
  FROM probes p LEFT JOIN cells c USING (spec_id, row_id, bucket) GROUP BY 1, 2, 3),
topk AS (SELECT spec_id, item, freq, row_number() OVER (PARTITION BY spec_id ORDER BY freq DESC, item) AS rnk FROM sf),
top AS (SELECT * FROM topk WHERE rnk <= 10),
e AS (SELECT t.spec_id, sum(abs(t.freq - est.estimate) / t.freq) AS s FROM top t JOIN est USING (spec_id, item) GROUP BY 1),
rowsum AS (
  SELECT r.spec_id, r.row_id, coalesce(sum(CAST(c.counter AS HUGEINT) * c.counter), 0) AS sum_sq
  FROM rows r LEFT JOIN cells c ON c.spec_id = r.spec_id AND c.row_id = r.row_id GROUP BY 1, 2),
fe AS (SELECT spec_id, median(CAST(sum_sq AS DOUBLE)) AS f2e FROM rowsum GROUP BY 1),
mom AS (SELECT spec_id, sum(freq) AS l, sum(CAST(freq AS HUGEINT) * freq) AS f2 FROM sf GROUP BY 1)
SELECT CAST(s.depth AS INTEGER) AS depth, CAST(s.width AS INTEGER) AS width, coalesce(e.s, 0.0) / 10 AS avg_rel_error,
  CASE WHEN coalesce(mom.l, 0) > 0 THEN fe.f2e / (CAST(mom.l AS DOUBLE) * mom.l) END AS f2_est_norm,
  CASE WHEN coalesce(mom.l, 0) > 0 THEN CAST(mom.f2 AS DOUBLE) / (CAST(mom.l AS DOUBLE) * mom.l) END AS f2_exact_norm
FROM sweep s LEFT JOIN e USING (spec_id) LEFT JOIN fe USING (spec_id) LEFT JOIN mom USING (spec_id)
