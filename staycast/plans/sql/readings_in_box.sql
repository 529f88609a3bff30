SELECT reading_id, geohash, lat, lng, wthr_date, avg_tmpr_c
FROM readings WHERE lat BETWEEN -30 AND 10 AND (lng >= 170 OR lng <= -150)
