-- The ten highest-priced issuers from records before 2023-01-04 00:00 UTC.
WITH rec_txt AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS t
  FROM quote_messages WHERE "timestamp" < TIMESTAMPTZ '2023-01-04 00:00:00+00'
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
  SELECT description, max(date) AS latest_date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS latest_value, arg_max(name, (ts, "partition", "offset")) FILTER (WHERE name IS NOT NULL) AS latest_name
  FROM rec GROUP BY description
)
SELECT description, strftime(latest_date, '%Y-%m-%d') AS max_date, latest_value AS last_value, latest_name AS name
FROM snap
ORDER BY latest_value DESC NULLS LAST, latest_name ASC NULLS LAST, description ASC NULLS LAST
LIMIT 10
