-- Daily calendar per series from its first level through the newest date overall.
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
levels AS (
  SELECT name, date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS level FROM rec
  WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date HAVING arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) IS NOT NULL
),
bounds AS (SELECT name, min(date) AS s FROM levels GROUP BY name),
stop AS (SELECT max(date) AS e FROM rec),
days AS (
  SELECT b.name, CAST(unnest(generate_series(b.s, stop.e, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds b, stop
)
SELECT d.name, d.day, l.level, l.date AS level_date
FROM days d ASOF LEFT JOIN levels l ON l.name = d.name AND l.date <= d.day
