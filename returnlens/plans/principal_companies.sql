-- The ten companies of each month whose shares traded the most money.
WITH irec_txt AS (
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
levels AS (
  SELECT name, date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS level FROM irec
  WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date
  HAVING arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) IS NOT NULL
),
bodies AS (SELECT fetch_id, fetched_at, body::JSON AS j FROM quote_payloads WHERE json_valid(body)),
elements AS (
  SELECT fetch_id, fetched_at, unnest(json_extract(j, '$.titulos[*]')) AS i, unnest(range(CAST(json_array_length(j, '$.titulos') AS BIGINT))) AS pos
  FROM bodies WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.titulos') = 'ARRAY'
),
items AS (
  SELECT fetched_at, fetch_id, pos,
         CASE WHEN json_type(i, '$.simbolo') = 'VARCHAR' THEN json_extract_string(i, '$.simbolo') END AS name,
         CASE WHEN json_type(i, '$.fecha') = 'VARCHAR' THEN TRY_CAST(split_part(json_extract_string(i, '$.fecha'), 'T', 1) AS DATE) END AS date,
         CASE WHEN json_type(i, '$.descripcion') = 'VARCHAR' THEN json_extract_string(i, '$.descripcion') END AS description,
         CASE WHEN json_type(i, '$.ultimoPrecio') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(i, '$.ultimoPrecio') AS DOUBLE) END AS value,
         CASE WHEN json_type(i, '$.volumen') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(i, '$.volumen') AS DOUBLE) END AS volume,
         coalesce(json_extract_string(i, '$.moneda') = 'USD', false) AS in_dollars
  FROM elements
),
latest AS (
  SELECT * FROM items WHERE name IS NOT NULL AND date <> DATE '0001-01-01' AND description IS NOT NULL AND value IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
),
usd AS (SELECT date, level FROM levels WHERE name = 'usd'),
traded AS (
  SELECT t.name, t.date, trim(regexp_replace(lower(nfc_normalize(t.description)), '\s+', ' ', 'g')) AS company,
         value * volume * CASE WHEN in_dollars THEN u.level ELSE 1 END AS money
  FROM latest t ASOF LEFT JOIN usd u ON u.date <= t.date
),
companies AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, company, count(DISTINCT name) AS tickers, sum(money) AS traded,
         bool_or(name IN (SELECT name FROM equity_baseline WHERE name IS NOT NULL)) AS in_baseline
  FROM traded WHERE money IS NOT NULL GROUP BY ALL
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY traded DESC, company) AS INTEGER) AS rank, company, tickers, traded,
       traded / NULLIF(sum(traded) OVER (PARTITION BY month), 0) * 100 AS share_pct, in_baseline
FROM companies QUALIFY rank <= 10
