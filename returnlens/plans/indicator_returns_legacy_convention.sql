-- Indicator report with the historic sign: (base - latest) / base.
WITH rec_txt AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM indicator_messages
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
  SELECT name, max(date) AS latest_date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS latest_value FROM rec GROUP BY name
)
SELECT b.name, TRY_CAST(b.max_date AS DATE) AS baseline_date, b.last_value AS baseline_value,
       s.latest_date, s.latest_value, strftime(s.latest_date, '%Y%m%d') AS formatted_date,
       b.last_value - s.latest_value AS difference, (b.last_value - s.latest_value) / NULLIF(b.last_value, 0) * 100 AS return_pct
FROM indicator_baseline b JOIN snap s ON s.name = b.name
