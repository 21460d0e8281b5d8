SELECT hour, count(*) AS incidents FROM default_view WHERE hour IS NOT NULL GROUP BY hour
