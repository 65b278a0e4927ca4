-- Month-end close and month-over-month return per ticker.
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
months AS (
  SELECT name, date_trunc('month', date)::DATE AS month, arg_max(close, date) AS month_close
  FROM closes GROUP BY name, date_trunc('month', date)::DATE
)
SELECT name, month, month_close,
       (month_close - lag(month_close) OVER w) / NULLIF(lag(month_close) OVER w, 0) * 100 AS return_pct
FROM months WINDOW w AS (PARTITION BY name ORDER BY month)
