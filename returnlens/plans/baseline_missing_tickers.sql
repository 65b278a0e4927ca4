-- Baseline shares that no issuer's last ticker matches, with their quote activity.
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
latest AS (SELECT arg_max(name, (ts, "partition", "offset")) FILTER (WHERE name IS NOT NULL) AS name FROM rec GROUP BY description),
act AS (SELECT name, count(*) AS records, max(date) AS last_date FROM rec WHERE name IS NOT NULL GROUP BY name)
SELECT b.description, b.name, coalesce(a.records, 0) AS records, a.last_date
FROM equity_baseline b LEFT JOIN act a ON a.name = b.name
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.name = b.name)
