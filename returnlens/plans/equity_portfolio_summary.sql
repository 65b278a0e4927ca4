-- Run summary of the equity report: holdings, total and mean return, gain on 1,000,000.
WITH report AS (
SELECT * FROM (WITH rec_txt AS (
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
snap AS (
  SELECT description, max(date) AS latest_date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS latest_value, arg_max(name, (ts, "partition", "offset")) FILTER (WHERE name IS NOT NULL) AS latest_name
  FROM rec GROUP BY description
)
SELECT b.name, b.description, TRY_CAST(b.max_date AS DATE) AS baseline_date, b.last_value AS baseline_value,
       s.latest_date, s.latest_value, strftime(s.latest_date, '%Y%m%d') AS formatted_date,
       s.latest_value - b.last_value AS difference, (s.latest_value - b.last_value) / NULLIF(b.last_value, 0) * 100 AS return_pct
FROM equity_baseline b JOIN snap s ON s.latest_name = b.name
)
)
SELECT count(return_pct) AS holdings, sum(return_pct) AS total_return_pct,
       sum(return_pct) / NULLIF(count(return_pct), 0) AS mean_return_pct,
       1000000.0 * (sum(return_pct) / NULLIF(count(return_pct), 0)) / 100 AS gain
FROM report
