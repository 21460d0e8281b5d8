SELECT severity, 'Level ' || severity AS label, count(*) AS incidents,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM enriched GROUP BY severity
