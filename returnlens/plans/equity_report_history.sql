-- The equity report as each daily run of 2023-2024 would have produced it.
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
runs AS (SELECT CAST(unnest(generate_series(DATE '2023-01-02', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS run_date),
snap AS (
  SELECT r.run_date, x.description, max(x.date) AS latest_date,
         arg_max(x.value, (x.ts, x."partition", x."offset")) FILTER (WHERE x.value IS NOT NULL) AS latest_value,
         arg_max(x.name, (x.ts, x."partition", x."offset")) FILTER (WHERE x.name IS NOT NULL) AS latest_name
  FROM runs r JOIN rec x ON x.ts < CAST(r.run_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY r.run_date, x.description
)
SELECT s.run_date, b.name, b.description, TRY_CAST(b.max_date AS DATE) AS baseline_date, b.last_value AS baseline_value,
       s.latest_date, s.latest_value, strftime(s.latest_date, '%Y%m%d') AS formatted_date,
       s.latest_value - b.last_value AS difference,
       (s.latest_value - b.last_value) / NULLIF(b.last_value, 0) * 100 AS return_pct
FROM equity_baseline b JOIN snap s ON s.latest_name = b.name
