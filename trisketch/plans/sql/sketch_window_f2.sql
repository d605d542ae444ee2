WITH tl AS (SELECT port, batch_id, received_at, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, date_trunc('minute', received_at) AS minute, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
sf AS (
  SELECT s.spec_id, i.minute, i.item, count(*) AS freq FROM items i JOIN sketch_specs s ON i.port = s.port
  WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2, 3),
rows AS (
  SELECT s.spec_id, h.row_id, s.width, h.a, h.b, h.c3, h.c2, h.c1, h.c0
  FROM sketch_specs s JOIN hash_coeffs h ON h.row_id < s.depth),
ends AS (SELECT DISTINCT spec_id, minute FROM sf),
windows AS (
  SELECT e.spec_id, e.minute, f.item, sum(f.freq) AS freq
  FROM ends e JOIN sf f ON f.spec_id = e.spec_id AND f.minute BETWEEN e.minute - INTERVAL 4 MINUTE AND e.minute GROUP BY 1, 2, 3),
cells AS (
  SELECT f.spec_id, f.minute, r.row_id, (((r.a) * (((f.item) % 8191 + 8191) % 8191) + (r.b)) % 8191 % (r.width)) AS bucket,
    sum((1 - 2 * (((((r.c3 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c2) % 2147483647) * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c1) % 2147483647 * (((f.item) % 2147483647 + 2147483647) % 2147483647) + r.c0) % 2147483647 % 2)) * f.freq) AS counter
  FROM windows f JOIN rows r ON f.spec_id = r.spec_id GROUP BY 1, 2, 3, 4),
squares AS (SELECT spec_id, minute, row_id, sum(CAST(counter AS DOUBLE) * counter) AS f2 FROM cells GROUP BY 1, 2, 3),
est AS (SELECT spec_id, minute, median(f2) AS f2 FROM squares GROUP BY 1, 2),
lengths AS (SELECT spec_id, minute, sum(freq) AS n FROM windows GROUP BY 1, 2)
SELECT CAST(spec_id AS INTEGER) AS spec_id, minute, n::BIGINT AS n_in_range, f2 / (CAST(n AS DOUBLE) * n) AS f2_est_norm
FROM est JOIN lengths USING (spec_id, minute)
