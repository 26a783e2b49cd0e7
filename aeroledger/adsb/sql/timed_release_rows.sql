-- Release rows with their time in whole milliseconds and its UTC day, both null if the text is not a valid time.
WITH pieces AS (
    SELECT *, regexp_extract(
        time_text,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?(?:([+-])([01]\d|2[0-3])([0-5]\d))?$',
        ['clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS piece
    FROM airframe_releases
), timed AS (
    SELECT * EXCLUDE (piece), epoch_ms(try_cast(piece.clock AS TIMESTAMP)) + rpad(piece.fraction, 3, '0')::INTEGER
        - coalesce(try_cast(piece.hours AS INTEGER) * 60 + try_cast(piece.minutes AS INTEGER), 0)
            * if(piece.sign = '-', -60000, 60000) AS millis
    FROM pieces
)
SELECT * EXCLUDE (millis), make_timestamptz(millis * 1000) AS event_time, make_timestamp(millis * 1000)::DATE AS day
FROM timed
