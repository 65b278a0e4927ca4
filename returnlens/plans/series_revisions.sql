-- Series points with two or more distinct published values.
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
pts AS (
  SELECT name, date, arg_min(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS first_value, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS last_value,
         count(DISTINCT value) AS distinct_values, min(ts) FILTER (WHERE value IS NOT NULL) AS first_arrival
  FROM rec WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date
)
SELECT p.name, p.date, p.first_value, p.last_value, p.distinct_values, timezone('UTC', p.first_arrival) AS first_arrival,
       timezone('UTC', (SELECT arg_min(r.ts, (r.ts, r."partition", r."offset")) FROM rec r WHERE r.name = p.name AND r.date = p.date AND r.value IS NOT NULL AND r.value <> p.first_value)) AS revised_at
FROM pts p WHERE p.distinct_values >= 2
