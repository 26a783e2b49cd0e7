-- Release rows with a valid time, a code and a registration, the latter without case, hyphens and white space.
SELECT * FROM (
    SELECT *, regexp_replace(upper(r), '[-\s\pZ]', '', 'g') AS registration FROM ${adsb/timed_release_rows}
)
WHERE day IS NOT NULL AND icao != '' AND registration != ''
