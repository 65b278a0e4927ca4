-- Well-formed quote records keyed by description and numbered in arrival order per key.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM (
    SELECT * FROM quote_messages)
),
txt AS (SELECT topic, "partition", "offset", ts, value IS NULL AS null_bytes, TRY(decode(value)) AS t FROM recs),
docs AS (SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM txt),
types AS (
  SELECT *, coalesce(json_type(j, '$.name'), 'NULL') AS tn, coalesce(json_type(j, '$.date'), 'NULL') AS td,
         coalesce(json_type(j, '$.description'), 'NULL') AS tdesc, coalesce(json_type(j, '$.value'), 'NULL') AS tv
  FROM docs
),
checked AS (
  SELECT topic, "partition", "offset", ts, t,
         CASE WHEN null_bytes THEN 'null_value'
              WHEN j IS NULL THEN 'not_json'
              WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN tn NOT IN ('NULL', 'VARCHAR') OR td NOT IN ('NULL', 'VARCHAR') OR tdesc NOT IN ('NULL', 'VARCHAR')
                   OR tv NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_type'
              WHEN tn = 'NULL' OR td = 'NULL' OR tv = 'NULL' THEN 'missing_field'
              WHEN NOT regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR TRY_CAST(json_extract_string(j, '$.date') AS DATE) IS NULL THEN 'bad_date'
         END AS reason
  FROM types
),
ok AS (
  SELECT c.*, CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM checked c JOIN docs d USING (topic, "partition", "offset")
  WHERE coalesce(reason, '') NOT IN ('null_value', 'not_json', 'not_object', 'bad_type')
)
SELECT description AS message_key,
       row_number() OVER (PARTITION BY description ORDER BY ts, "partition", "offset") AS seq,
       name, date, value, description
FROM ok
