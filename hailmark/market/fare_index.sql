-- Builds on: decoded_trips
WITH routes AS (
    SELECT year_month, pu_id, do_id, company, count(*) AS trips, sum(base_passenger_fare) AS fares
    FROM decoded_trips
    WHERE isfinite(base_passenger_fare) AND base_passenger_fare > 0
    GROUP BY ALL
), compared AS (
    SELECT own.*, sum(rival.fares) / sum(rival.trips) AS rival_fare
    FROM routes AS own JOIN routes AS rival USING (year_month, pu_id, do_id)
    WHERE own.company <> rival.company
    GROUP BY ALL
)
SELECT company, year_month, sum(trips)::BIGINT AS compared_trips,
    sum(fares) / sum(trips) AS avg_fare,
    sum(trips * rival_fare) / sum(trips) AS rival_avg_fare,
    avg_fare / rival_avg_fare * 100 AS fare_index
FROM compared
GROUP BY company, year_month
