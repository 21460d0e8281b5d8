SELECT incident_id, ts, year, month, day, hour, minute, day_name, year_month FROM enriched
