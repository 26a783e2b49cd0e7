-- Daily sightings with the catalog fields derived from them.
WITH cabins AS (
    SELECT *, regexp_extract_all(physical_pax_configuration, '[A-Z]\d\d\d?') AS zones FROM ${fleet/daily_sightings}
)
SELECT airline, flight_date, registration, type_code, type_name AS full_name,
    [maker FOR maker IN ['Airbus', 'Boeing', 'Embraer'] IF contains(lower(type_name), lower(maker))][1] AS manufacturer,
    nullif(regexp_extract(type_name, 'A?\d{3}'), '') AS model,
    nullif(regexp_extract(type_name, '-(\d+)', 1), '') AS variant,
    sub_fleet_code_id AS sub_fleet_code, cabin_crew_employer, cockpit_crew_employer,
    physical_pax_configuration AS physical_configuration,
    coalesce(list_sum([z[2:]::INTEGER FOR z IN zones IF z[1] IN ('P', 'F')]), 0)::INTEGER AS first_seats,
    coalesce(list_sum([z[2:]::INTEGER FOR z IN zones IF z[1] IN ('J', 'C')]), 0)::INTEGER AS business_seats,
    coalesce(list_sum([z[2:]::INTEGER FOR z IN zones IF z[1] IN ('W', 'S')]), 0)::INTEGER AS premium_seats,
    coalesce(list_sum([z[2:]::INTEGER FOR z IN zones IF z[1] IN ('Y', 'M')]), 0)::INTEGER AS economy_seats,
    nullif(first_seats + business_seats + premium_seats + economy_seats, 0) AS total_seats,
    CASE WHEN wifi_enabled IS DISTINCT FROM 'Y' THEN 'none' WHEN high_speed_wifi = 'Y' THEN 'high-speed'
        ELSE 'low-speed' END AS wifi,
    CASE WHEN high_speed_wifi = 'Y' THEN 'Starlink' END AS wifi_provider,
    satellite_connectivity_on_board IS NOT DISTINCT FROM 'Y' AS satellite
FROM cabins
