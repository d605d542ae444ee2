WITH tl AS (SELECT port, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM item_lines),
p AS (SELECT port, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS item FROM tl)
SELECT port, count(item)::BIGINT AS n_total, (count(*) - count(item))::BIGINT AS n_invalid FROM p GROUP BY 1
