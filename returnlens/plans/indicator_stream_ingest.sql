-- Final table of the streaming indicator ingest: one parsed row per record.
WITH rec_txt AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t, value IS NULL AS null_bytes
  FROM indicator_messages
),
rec_doc AS (
  SELECT "partition", "offset", ts, t, null_bytes, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM rec_txt
),
rec AS (
  SELECT "partition", "offset", ts, t, null_bytes, j,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM rec_doc
)
SELECT "partition", "offset" AS seq, timezone('UTC', ts) AS "timestamp", name, date, value,
       CASE WHEN null_bytes THEN false
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN true
            WHEN coalesce(json_type(j, '$.name'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN true
            WHEN coalesce(json_type(j, '$.date'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN true
            WHEN coalesce(json_type(j, '$.description'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN true
            WHEN coalesce(json_type(j, '$.value'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN true
            ELSE false END AS malformed
FROM rec
