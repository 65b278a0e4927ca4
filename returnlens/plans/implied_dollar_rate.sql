-- Median dollar rate implied by shares quoted in pesos and dollars, per date, with its premium.
WITH rec_doc AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value))::JSON END AS j
  FROM quote_messages
),
rec AS (
  SELECT "partition", "offset", ts,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
         CASE WHEN json_type(j, '$.date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.date') AS DATE) END AS date,
         CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value
  FROM rec_doc
),
closes AS (
  SELECT name, date, arg_max(value, (ts, "partition", "offset")) AS close FROM rec
  WHERE name IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL GROUP BY name, date
),
issuers AS (
  SELECT DISTINCT name, trim(regexp_replace(lower(nfc_normalize(description)), '\s+', ' ', 'g')) AS issuer
  FROM rec WHERE name IS NOT NULL AND description IS NOT NULL
),
pairs AS (
  SELECT DISTINCT p.name AS peso, d.name AS dollar FROM issuers p JOIN issuers d ON d.name = p.name || 'D' AND d.issuer = p.issuer
),
days AS (
  SELECT a.date, count(*) AS pairs, median(a.close / b.close) AS implied_rate
  FROM pairs JOIN closes a ON a.name = peso JOIN closes b ON b.name = dollar AND b.date = a.date
  WHERE a.close > 0 AND b.close > 0 GROUP BY a.date
),
irec AS (
  SELECT "partition", "offset", "timestamp" AS ts, CASE WHEN json_valid(TRY(decode(value))) THEN TRY(decode(value))::JSON END AS j FROM indicator_messages
),
levels AS (
  SELECT date, arg_max(v, (ts, "partition", "offset")) AS level FROM (
    SELECT *, TRY_CAST(json_extract_string(j, '$.date') AS DATE) AS date, CAST(json_extract(j, '$.value') AS DOUBLE) AS v FROM irec
    WHERE json_extract_string(j, '$.name') = 'usd' AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  ) WHERE date IS NOT NULL GROUP BY date
)
SELECT d.date, d.pairs, d.implied_rate, l.level AS usd_level, (d.implied_rate - l.level) / NULLIF(l.level, 0) * 100 AS premium_pct
FROM days d ASOF LEFT JOIN levels l ON l.date <= d.date
