-- Close, record count and arrival span per (ticker, quote date).
WITH rec_txt AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM quote_messages
),
rec_doc AS (
  SELECT "partition", "offset", ts, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM rec_txt
),
rec AS (
  SELECT "partition", "offset", ts,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM rec_doc
)
SELECT name, date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS close, count(*) AS records,
       timezone('UTC', min(ts)) AS first_arrival, timezone('UTC', max(ts)) AS last_arrival
FROM rec WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date
