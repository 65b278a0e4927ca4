-- Worst peak-to-trough fall of each ticker's daily close.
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
chg AS (
  SELECT name, date, close, lag(close) OVER (PARTITION BY name ORDER BY date) AS prev_close
  FROM closes
),
changes AS (
  SELECT *, (close - prev_close) / NULLIF(prev_close, 0) * 100 AS change_pct FROM chg
),
pos AS (SELECT name FROM closes GROUP BY name HAVING max(close) > 0),
dd AS (
  SELECT c.name, c.date, c.close,
         max(c.close) OVER (PARTITION BY c.name ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM closes c JOIN pos USING (name)
),
dd2 AS (SELECT *, CASE WHEN peak > 0 THEN (peak - close) / peak * 100 END AS ddp FROM dd),
mx AS (SELECT name, max(ddp) AS m FROM dd2 GROUP BY name),
trough AS (
  SELECT d.name, coalesce(mx.m, 0.0) AS max_drawdown_pct, min(d.date) FILTER (WHERE d.ddp = mx.m) AS trough_date
  FROM dd2 d JOIN mx USING (name) GROUP BY d.name, mx.m
),
tp AS (SELECT t.*, d.peak AS trough_peak FROM trough t JOIN dd2 d ON d.name = t.name AND d.date = t.trough_date)
SELECT tp.name, tp.max_drawdown_pct,
       (SELECT min(c.date) FROM closes c WHERE c.name = tp.name AND c.date <= tp.trough_date AND c.close = tp.trough_peak) AS peak_date,
       tp.trough_date
FROM tp
