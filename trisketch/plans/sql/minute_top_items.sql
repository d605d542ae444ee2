WITH tl AS (SELECT port, batch_id, received_at, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, date_trunc('minute', received_at) AS minute, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
counts AS (SELECT port, minute, item, count(*) AS freq FROM items GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY port, minute ORDER BY freq DESC, item) AS rank FROM counts)
SELECT port, minute, rank::INTEGER AS rank, item, freq::BIGINT AS freq FROM ranked WHERE rank <= 10
