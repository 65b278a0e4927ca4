-- Baseline shares matched to each ticker's own latest quote.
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
latest AS (
  SELECT name, max(date) AS latest_date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS latest_value, arg_max(description, (ts, "partition", "offset")) FILTER (WHERE description IS NOT NULL) AS latest_description
  FROM rec WHERE name IS NOT NULL GROUP BY name
)
SELECT b.description, b.name, TRY_CAST(b.max_date AS DATE) AS baseline_date, b.last_value AS baseline_value,
       l.latest_date, l.latest_value, l.latest_description,
       l.latest_value - b.last_value AS difference,
       (l.latest_value - b.last_value) / NULLIF(b.last_value, 0) * 100 AS return_pct
FROM equity_baseline b JOIN latest l ON l.name = b.name
