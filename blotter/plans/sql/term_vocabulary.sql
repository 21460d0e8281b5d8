, train AS (
  SELECT description FROM enriched
  WHERE description IS NOT NULL AND category IS NOT NULL
    AND substr(md5('split:42:' || CAST(incident_id AS VARCHAR)), 1, 8) >= '4ccccccd'
), toks AS (
  SELECT regexp_extract_all(lower(description), '[\pL\p{Nd}\p{Nl}\pM\p{Pc}]{2,}') AS t FROM train
), terms AS (
  SELECT unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term FROM toks
)
SELECT term, count(*) AS corpus_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INTEGER) AS position
FROM terms GROUP BY term
QUALIFY position < 5000
