-- By brute force.
-- uses: dim_station
WITH located AS (
  SELECT * FROM dim_station WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), distances AS (
  SELECT a.station_id, b.station_id AS neighbour_id, b.altitude - a.altitude AS altitude_difference,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
      AS distance_km
  FROM located a JOIN located b ON a.station_id <> b.station_id
)
SELECT station_id,
  row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id)::INTEGER AS position,
  neighbour_id, distance_km, altitude_difference
FROM distances QUALIFY position <= 3
