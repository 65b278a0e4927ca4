-- Return and rank of shares, dollars and deposits by month of entry and holding period.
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
closes AS (
  SELECT name, date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS close FROM rec
  WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date HAVING arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) IS NOT NULL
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
levels AS (
  SELECT name, date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS level FROM irec
  WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date
  HAVING arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2024-12-31', INTERVAL 1 MONTH)) AS DATE) AS day),
periods AS (
  SELECT day AS entry, months, CAST(day + to_months(months) AS DATE) AS "exit" FROM days, (VALUES (1), (3), (6), (12)) m(months)
  WHERE day + to_months(months) <= DATE '2024-12-31'
),
names AS (SELECT DISTINCT name FROM closes),
prices AS (SELECT n.name, n.day, c.close AS price FROM (SELECT * FROM names, days) n ASOF JOIN closes c ON c.name = n.name AND c.date <= n.day),
series AS (
  SELECT s.name, s.day, l.level AS price FROM (SELECT * FROM (VALUES ('usd'), ('plazo_fijo')) v(name), days) s
  ASOF JOIN levels l ON l.name = s.name AND l.date <= s.day
),
picks AS (SELECT name, day, price FROM prices QUALIFY row_number() OVER (PARTITION BY day ORDER BY price DESC, name) <= 10),
held AS (
  SELECT p.entry, p.months, 'shares' AS asset, (b.price - a.price) / NULLIF(a.price, 0) * 100 AS r
  FROM periods p JOIN picks a ON a.day = p.entry JOIN prices b ON b.name = a.name AND b.day = p."exit"
  UNION ALL
  SELECT p.entry, p.months, a.name, (b.price - a.price) / NULLIF(a.price, 0) * 100
  FROM periods p JOIN series a ON a.day = p.entry JOIN series b ON b.name = a.name AND b.day = p."exit"
),
returns AS (
  SELECT p.entry, p.months, v.asset, avg(h.r) AS return_pct FROM periods p CROSS JOIN (VALUES ('shares'), ('usd'), ('plazo_fijo')) v(asset)
  LEFT JOIN held h ON h.entry = p.entry AND h.months = p.months AND h.asset = v.asset GROUP BY ALL
)
SELECT entry, months, asset, return_pct,
       CASE WHEN return_pct IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY entry, months ORDER BY return_pct DESC NULLS LAST) AS INTEGER) END AS rank
FROM returns
