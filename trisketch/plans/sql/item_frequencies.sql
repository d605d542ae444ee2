WITH tl AS (SELECT port, batch_id, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL), sf AS (
  SELECT s.spec_id, i.item, count(*) AS freq FROM items i JOIN sketch_specs s ON i.port = s.port
  WHERE i.item BETWEEN s.range_lo AND s.range_hi GROUP BY 1, 2)
SELECT CAST(spec_id AS INTEGER) AS spec_id, item, freq::BIGINT AS freq FROM sf
