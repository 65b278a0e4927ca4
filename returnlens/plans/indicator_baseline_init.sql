-- Every series from records before 2023-01-05 00:00 UTC or, if there are none, before the midnight after the first.
WITH rec_txt AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM indicator_messages WHERE epoch_us("timestamp") < (
    SELECT CASE WHEN min(epoch_us("timestamp")) < 1672876800000000 THEN 1672876800000000
                ELSE (min(epoch_us("timestamp")) // 86400000000 + 1) * 86400000000 END FROM indicator_messages)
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
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value,
         CASE WHEN json_type(j, '$.key') = 'VARCHAR' THEN json_extract_string(j, '$.key') END AS key
  FROM rec_doc
)
SELECT name, strftime(max(date), '%Y-%m-%d') AS max_date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS last_value, arg_max(key, (ts, "partition", "offset")) FILTER (WHERE key IS NOT NULL) AS key
FROM rec GROUP BY name
