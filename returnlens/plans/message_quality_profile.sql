-- Daily quality profile per topic: rows, records, copies, NULL, malformed, incomplete.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value FROM (
    SELECT * FROM quote_messages UNION ALL SELECT * FROM indicator_messages)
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
counts AS (
  SELECT topic, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS records,
         count(*) FILTER (WHERE reason = 'null_value') AS null_values,
         count(*) FILTER (WHERE reason IN ('not_json', 'not_object', 'bad_type')) AS malformed,
         count(*) FILTER (WHERE reason = 'missing_field') AS incomplete
  FROM checked GROUP BY topic, CAST(timezone('UTC', ts) AS DATE)
),
allrows AS (
  SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS rows FROM (
    SELECT * FROM quote_messages UNION ALL SELECT * FROM indicator_messages) GROUP BY 1, 2
)
SELECT a.topic, a.day, a.rows, c.records, a.rows - c.records AS relanded, c.null_values, c.malformed, c.incomplete
FROM allrows a JOIN counts c ON c.topic = a.topic AND c.day = a.day
