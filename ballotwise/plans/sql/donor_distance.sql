-- Great-circle miles between coordinate pairs; null when any coordinate is null.
WITH c AS (
    SELECT pair_id,
           sin(radians(lat_a)) * sin(radians(lat_b))
           + cos(radians(lat_a)) * cos(radians(lat_b)) * cos(radians(long_b) - radians(long_a)) AS cos_arc
    FROM geo_pairs
)
SELECT pair_id,
       degrees(acos(CASE WHEN cos_arc > 1.0 THEN 1.0 WHEN cos_arc < -1.0 THEN -1.0 ELSE cos_arc END)) * 69.09 AS miles
FROM c
