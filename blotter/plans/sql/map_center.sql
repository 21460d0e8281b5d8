SELECT avg(latitude) AS latitude, avg(longitude) AS longitude FROM default_view
