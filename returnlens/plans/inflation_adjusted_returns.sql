-- Real return of each baseline share, deflated by compounded monthly inflation.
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
rates AS (
  SELECT date_trunc('month', date)::DATE AS month, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS rate
  FROM irec WHERE name = 'inflacion_mensual_oficial' AND date IS NOT NULL GROUP BY 1
),
rows AS (
  SELECT b.description, b.name, b.last_value, l.latest_value,
         (date_trunc('month', TRY_CAST(b.max_date AS DATE)) + INTERVAL 1 MONTH)::DATE AS first_month,
         date_trunc('month', l.latest_date)::DATE AS last_month
  FROM equity_baseline b JOIN latest l ON l.name = b.name
),
months AS (
  SELECT r.description, r.name, CAST(unnest(generate_series(r.first_month, r.last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM rows r WHERE r.first_month <= r.last_month
),
agg AS (
  SELECT m.description, m.name, count(x.rate) AS n_rate, count(*) - count(x.rate) AS n_missing,
         product(1 + x.rate / 100) AS factor
  FROM months m LEFT JOIN rates x ON x.month = m.month GROUP BY m.description, m.name
),
res AS (
  SELECT r.description, r.name, (r.latest_value - r.last_value) / NULLIF(r.last_value, 0) * 100 AS return_pct,
         CAST(coalesce(a.n_rate, 0) AS INTEGER) AS months, CAST(coalesce(a.n_missing, 0) AS INTEGER) AS months_missing,
         coalesce(a.factor, 1.0) AS inflation_factor
  FROM rows r LEFT JOIN agg a ON a.description IS NOT DISTINCT FROM r.description AND a.name = r.name
)
SELECT description, name, return_pct, months, months_missing, inflation_factor,
       ((1 + return_pct / 100) / NULLIF(inflation_factor, 0) - 1) * 100 AS real_return_pct
FROM res
