-- Records of both topics that the daily reports depend on.
WITH rec_txt AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM quote_messages
),
rec_doc AS (
  SELECT topic, "partition", "offset", ts, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM rec_txt
),
rec AS (
  SELECT topic, "partition", "offset", ts,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM rec_doc
),
irec_txt AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM indicator_messages
),
irec_doc AS (
  SELECT topic, "partition", "offset", ts, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM irec_txt
),
irec AS (
  SELECT topic, "partition", "offset", ts,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM irec_doc
)
SELECT topic, "partition", "offset", name, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY name, date, value IS NULL ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS by_date,
         row_number() OVER (PARTITION BY description, value IS NULL ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS by_value,
         row_number() OVER (PARTITION BY description, name IS NULL ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS by_name,
         row_number() OVER (PARTITION BY description ORDER BY date DESC NULLS LAST, ts DESC, "partition" DESC, "offset" DESC) AS by_last
  FROM rec
)
WHERE (by_date = 1 AND name IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL)
   OR (by_value = 1 AND value IS NOT NULL) OR (by_name = 1 AND name IS NOT NULL) OR (by_last = 1 AND date IS NOT NULL)
UNION ALL
SELECT topic, "partition", "offset", name, date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY name, date, value IS NULL ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS by_date,
         row_number() OVER (PARTITION BY name, value IS NULL ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS by_value,
         row_number() OVER (PARTITION BY name, name IS NULL ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS by_name,
         row_number() OVER (PARTITION BY name ORDER BY date DESC NULLS LAST, ts DESC, "partition" DESC, "offset" DESC) AS by_last
  FROM irec
)
WHERE (by_date = 1 AND name IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL)
   OR (by_value = 1 AND value IS NOT NULL) OR (by_name = 1 AND name IS NOT NULL) OR (by_last = 1 AND date IS NOT NULL)
