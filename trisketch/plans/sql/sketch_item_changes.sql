WITH tl AS (SELECT port, batch_id, received_at, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, date_trunc('minute', received_at) AS minute, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
sf AS (
  SELECT s.spec_id, i.item, count(*) FILTER (batch_id < 300) AS freq_before, count(*) FILTER (batch_id >= 300) AS freq_after
  FROM items i JOIN sketch_specs s ON i.port = s.port
  WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2),
rows AS (
  SELECT s.spec_id, h.row_id, s.width, h.a, h.b, h.c3, h.c2, h.c1, h.c0
  FROM sketch_specs s JOIN hash_coeffs h ON h.row_id < s.depth),
probes AS (
  SELECT f.*, r.row_id, (((r.a) * (((f.item) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.width)) AS bucket,
    (1 - 2 * (((((r.c3 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c2) % 2147483647) * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c1) % 2147483647 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c0) % 2147483647 % 2)) AS sign
  FROM sf f JOIN rows r ON f.spec_id = r.spec_id),
cells AS (SELECT spec_id, row_id, bucket, sum(sign * (freq_after - freq_before)) AS counter FROM probes GROUP BY 1, 2, 3),
est AS (
  SELECT p.spec_id, p.item, p.freq_before, p.freq_after, median(CAST(p.sign * c.counter AS DOUBLE)) AS change_estimate
  FROM probes p JOIN cells c USING (spec_id, row_id, bucket) GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY spec_id ORDER BY abs(change_estimate) DESC, item) AS rank FROM est)
SELECT CAST(spec_id AS INTEGER) AS spec_id, rank::INTEGER AS rank, item, freq_before::BIGINT AS freq_before,
  freq_after::BIGINT AS freq_after, change_estimate
FROM ranked JOIN sketch_specs USING (spec_id) WHERE rank <= top_k
