-- Full history per (series, date) from every response, the newest fetch's number winning.
WITH docs AS (
  SELECT fetch_id, fetched_at, url, body::JSON AS j FROM series_payloads
  WHERE json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
items AS (
  SELECT fetch_id, fetched_at, url, CAST(json_array_length(j) AS BIGINT) AS n, unnest(json_extract(j, '$[*]')) AS item,
         generate_subscripts(json_extract(j, '$[*]'), 1) - 1 AS pos
  FROM docs
),
pts AS (
  SELECT fetch_id, fetched_at, url, n, pos,
         CASE WHEN json_type(item, '$.d') = 'VARCHAR' AND regexp_full_match(json_extract_string(item, '$.d'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(item, '$.d') AS DATE) END AS date,
         CASE WHEN json_type(item, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(item, '$.v') AS DOUBLE) END AS value
  FROM items
),
named AS (
  SELECT regexp_extract(regexp_replace(split_part(url, '?', 1), '/+$', ''), '[^/]*$') AS name, date, value,
         fetch_id, fetched_at, pos
  FROM pts WHERE date IS NOT NULL
)
SELECT name, date,
       arg_max(value, (fetched_at, fetch_id, pos)) FILTER (WHERE value IS NOT NULL) AS value,
       arg_max(fetch_id, (fetched_at, fetch_id, pos)) FILTER (WHERE value IS NOT NULL) AS fetch_id,
       count(DISTINCT fetch_id) AS fetches
FROM named GROUP BY name, date
