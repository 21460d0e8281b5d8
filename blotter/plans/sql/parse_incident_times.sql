SELECT incident_id, dates, ts FROM timed
