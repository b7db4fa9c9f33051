-- The distance between the user u and the center c.
2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(u.latitude::DOUBLE - c.latitude::DOUBLE) / 2), 2)
    + cos(radians(u.latitude::DOUBLE)) * cos(radians(c.latitude::DOUBLE))
    * pow(sin(radians(u.longitude::DOUBLE - c.longitude::DOUBLE) / 2), 2))))
