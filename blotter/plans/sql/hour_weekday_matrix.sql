SELECT hour,
  count(*) FILTER (WHERE day_of_week = 'Monday') AS monday,
  count(*) FILTER (WHERE day_of_week = 'Tuesday') AS tuesday,
  count(*) FILTER (WHERE day_of_week = 'Wednesday') AS wednesday,
  count(*) FILTER (WHERE day_of_week = 'Thursday') AS thursday,
  count(*) FILTER (WHERE day_of_week = 'Friday') AS friday,
  count(*) FILTER (WHERE day_of_week = 'Saturday') AS saturday,
  count(*) FILTER (WHERE day_of_week = 'Sunday') AS sunday
FROM enriched WHERE hour IS NOT NULL GROUP BY hour
