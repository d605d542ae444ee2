WITH tl AS (SELECT port, batch_id, received_at, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
items AS (
  SELECT port, batch_id, date_trunc('minute', received_at) AS minute, TRY_CAST(t AS BIGINT) AS item FROM tl
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL),
counts AS (SELECT port, item, count(*) AS freq FROM items GROUP BY 1, 2),
ranked AS (
  SELECT port, row_number() OVER w AS rank, item, freq, sum(freq) OVER w AS cumulative,
    sum(freq) OVER (PARTITION BY port) AS total
  FROM counts WINDOW w AS (PARTITION BY port ORDER BY freq DESC, item ROWS UNBOUNDED PRECEDING))
SELECT port, rank, item, freq::BIGINT AS freq, cumulative::BIGINT AS cumulative, cumulative / total AS share FROM ranked
