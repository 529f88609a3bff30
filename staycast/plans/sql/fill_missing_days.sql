WITH observed AS (SELECT geohash AS cell, weather_date, avg(avg_tmpr_c) AS mean_c FROM temperatures GROUP BY ALL),
calendar AS (SELECT DISTINCT cell, weather_date + unnest([0, 1, 2, 3]) AS weather_date FROM observed)
SELECT calendar.cell, calendar.weather_date,
       earlier.mean_c + (later.mean_c - earlier.mean_c) * (calendar.weather_date - earlier.weather_date)
           / greatest(later.weather_date - earlier.weather_date, 1) AS temperature_c,
       earlier.weather_date < later.weather_date AS filled
FROM calendar
ASOF JOIN observed AS earlier ON calendar.cell = earlier.cell AND calendar.weather_date >= earlier.weather_date
ASOF JOIN observed AS later ON calendar.cell = later.cell AND calendar.weather_date <= later.weather_date
WHERE later.weather_date - earlier.weather_date <= 4
