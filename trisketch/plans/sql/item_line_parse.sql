WITH tl AS (SELECT port, batch_id, received_at, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines)
SELECT port, batch_id, received_at, line, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item FROM tl
