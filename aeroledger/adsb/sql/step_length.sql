-- The great-circle kilometres from the previous fix of the window `track`.
2 * 6371 * asin(sqrt(least(1, coalesce(
    sin(radians(lat - lag(lat) OVER track) / 2) ** 2
    + cos(radians(lat)) * cos(radians(lag(lat) OVER track)) * sin(radians(lon - lag(lon) OVER track) / 2) ** 2,
    0
))))
