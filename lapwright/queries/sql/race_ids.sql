SELECT session_id, coalesce(codes.race_code, upper(left(venue, 3))) AS race_code,
    codes.race_code IS NULL AS is_fallback,
    printf('%s-%s%02d', series, coalesce(codes.race_code, upper(left(venue, 3))), race_year % 100) AS race_id
FROM race_calendar LEFT JOIN location_codes codes USING (venue)
