, train AS (
  SELECT incident_id, description, row_number() OVER () AS rid FROM enriched
  WHERE description IS NOT NULL AND category IS NOT NULL
    AND substr(md5('split:42:' || CAST(incident_id AS VARCHAR)), 1, 8) >= '4ccccccd'
), toks AS (
  SELECT incident_id, rid, regexp_extract_all(lower(description), '[\pL\p{Nd}\p{Nl}\pM\p{Pc}]{2,}') AS t FROM train
), terms AS (
  SELECT incident_id, rid,
         unnest(list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]))) AS term
  FROM toks
), tf AS (
  SELECT incident_id, rid, term, count(*) AS tf FROM terms GROUP BY incident_id, rid, term
), vocab AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
  QUALIFY row_number() OVER (ORDER BY sum(tf) DESC, term) <= 5000
), raw AS (
  SELECT tf.incident_id, tf.rid, tf.term,
         tf.tf * (ln((1 + (SELECT count(*) FROM train)) / (1.0 + v.df)) + 1) AS raw
  FROM tf JOIN vocab v USING (term)
)
SELECT incident_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY rid)) AS weight
FROM raw
