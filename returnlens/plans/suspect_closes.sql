-- Closes of 0 or less, or far from the medians of the closes before and after them.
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
closes AS (
  SELECT name, date, arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) AS close FROM rec
  WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name, date HAVING arg_max(value, (ts, "partition", "offset")) FILTER (WHERE value IS NOT NULL) IS NOT NULL
),
priced AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date) AS rn FROM closes WHERE close > 0),
places AS (
  SELECT c.*, (SELECT count(*) FROM priced p WHERE p.name = c.name AND p.date < c.date) AS earlier,
         (SELECT count(*) FROM priced p WHERE p.name = c.name AND p.date <= c.date) AS upto
  FROM closes c
),
levels AS (
  SELECT c.name, c.date, any_value(c.close) AS close,
         median(p.close) FILTER (WHERE p.rn <= c.earlier) AS before, median(p.close) FILTER (WHERE p.rn > c.upto) AS after
  FROM places c LEFT JOIN priced p ON p.name = c.name AND (p.rn BETWEEN c.earlier - 4 AND c.earlier OR p.rn BETWEEN c.upto + 1 AND c.upto + 5)
  GROUP BY c.name, c.date
)
SELECT name, date, close, before, after FROM levels
WHERE close <= 0 OR (coalesce(before, after) IS NOT NULL
  AND (before IS NULL OR close >= 3 * before OR close <= before / 3) AND (after IS NULL OR close >= 3 * after OR close <= after / 3))
