WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), sf AS (
  SELECT s.spec_id, i.item, count(*) AS freq FROM items i JOIN sketch_specs s ON i.port = s.port
  WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2), tot AS (SELECT port, count(*) AS n FROM items GROUP BY 1),
mom AS (SELECT spec_id, sum(freq) AS l, count(*) AS d, sum(CAST(freq AS HUGEINT) * freq) AS f2 FROM sf GROUP BY 1),
st AS (SELECT s.spec_id, coalesce(tot.n, 0) AS n_total, coalesce(mom.l, 0) AS n_in_range, coalesce(mom.d, 0) AS n_distinct, coalesce(mom.f2, 0) AS f2
  FROM sketch_specs s LEFT JOIN tot ON tot.port = s.port LEFT JOIN mom ON mom.spec_id = s.spec_id)
SELECT CAST(spec_id AS INTEGER) AS spec_id, f2::BIGINT AS f2, CASE WHEN n_in_range > 0 THEN CAST(f2 AS DOUBLE) / (CAST(n_in_range AS DOUBLE) * n_in_range) END AS f2_norm FROM st
