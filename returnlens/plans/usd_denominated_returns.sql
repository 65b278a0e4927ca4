-- Return of each baseline share in dollars, at the dollar level of each price's own date.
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
),
irec_txt AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM indicator_messages
),
irec_doc AS (
  SELECT "partition", "offset", ts, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM irec_txt
),
irec AS (
  SELECT "partition", "offset", ts,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM irec_doc
),
latest AS (
  SELECT name, max(date) AS latest_date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS latest_value FROM rec WHERE name IS NOT NULL GROUP BY name
),
usd AS (
  SELECT date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS level FROM irec
  WHERE name = 'usd' AND date IS NOT NULL GROUP BY date HAVING arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) IS NOT NULL
),
rows AS (
  SELECT b.description, b.name, b.last_value, TRY_CAST(b.max_date AS DATE) AS base_date, l.latest_date, l.latest_value
  FROM equity_baseline b JOIN latest l ON l.name = b.name
),
conv AS (
  SELECT r.*,
         (SELECT arg_max(u.level, u.date) FROM usd u WHERE u.date <= r.base_date) AS usd_base,
         (SELECT arg_max(u.level, u.date) FROM usd u WHERE u.date <= r.latest_date) AS usd_latest
  FROM rows r
),
money AS (
  SELECT description, name, last_value / NULLIF(usd_base, 0) AS baseline_usd, latest_value / NULLIF(usd_latest, 0) AS latest_usd
  FROM conv
)
SELECT description, name, baseline_usd, latest_usd,
       (latest_usd - baseline_usd) / NULLIF(baseline_usd, 0) * 100 AS return_usd_pct
FROM money
