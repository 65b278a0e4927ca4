-- Worst fall of each compared asset's value of one unit invested at the baseline.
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
cal AS (SELECT CAST(unnest(generate_series(DATE '2023-01-02', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
eq AS (
  SELECT c.day, b.name, b.last_value FROM cal c, equity_baseline b
),
eqp AS (
  SELECT e.day, (p.close - e.last_value) / NULLIF(e.last_value, 0) * 100 AS r
  FROM eq e ASOF LEFT JOIN closes p ON p.name = e.name AND p.date <= e.day
),
shares AS (SELECT day, 'shares' AS asset, avg(r) AS return_pct FROM eqp GROUP BY day),
ind AS (
  SELECT c.day, b.name, b.last_value FROM cal c, indicator_baseline b WHERE b.name IN ('usd', 'plazo_fijo')
),
indp AS (
  SELECT i.day, i.name AS asset, (l.level - i.last_value) / NULLIF(i.last_value, 0) * 100 AS return_pct
  FROM ind i ASOF LEFT JOIN levels l ON l.name = i.name AND l.date <= i.day
),
grid AS (SELECT c.day, a.asset FROM cal c, (VALUES ('shares'), ('usd'), ('plazo_fijo')) a(asset)),
vals AS (SELECT * FROM shares UNION ALL SELECT * FROM indp),
j AS (SELECT g.day, g.asset, v.return_pct FROM grid g LEFT JOIN vals v ON v.day = g.day AND v.asset = g.asset),
ca AS (
SELECT day, asset, return_pct, 1000000.0 * return_pct / 100 AS gain,
       CASE WHEN return_pct IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY day ORDER BY return_pct DESC NULLS LAST) AS INTEGER) END AS rank
FROM j
),
lv AS (SELECT asset AS name, day AS date, 1 + return_pct / 100 AS close FROM ca WHERE return_pct IS NOT NULL),
lpos AS (SELECT name FROM lv GROUP BY name HAVING max(close) > 0),
ldd AS (
  SELECT c.name, c.date, c.close,
         max(c.close) OVER (PARTITION BY c.name ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM lv c JOIN lpos USING (name)
),
ldd2 AS (SELECT *, CASE WHEN peak > 0 THEN (peak - close) / peak * 100 END AS ddp FROM ldd),
mx AS (SELECT name, max(ddp) AS m FROM ldd2 GROUP BY name),
trough AS (
  SELECT d.name, coalesce(mx.m, 0.0) AS max_drawdown_pct, min(d.date) FILTER (WHERE d.ddp = mx.m) AS trough_date
  FROM ldd2 d JOIN mx USING (name) GROUP BY d.name, mx.m
),
tp AS (SELECT t.*, d.peak AS trough_peak FROM trough t JOIN ldd2 d ON d.name = t.name AND d.date = t.trough_date)
SELECT tp.name AS asset, tp.max_drawdown_pct,
       (SELECT min(c.date) FROM lv c WHERE c.name = tp.name AND c.date <= tp.trough_date AND c.close = tp.trough_peak) AS peak_date,
       tp.trough_date
FROM tp
