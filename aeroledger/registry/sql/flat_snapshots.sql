-- Each snapshot record once, as text columns.
SELECT DISTINCT download_date, coalesce(nullif(COLUMNS(* EXCLUDE (download_date)), 'None'), '')
FROM (
    SELECT download_date, transponder_code_hex, registration_number,
        array_to_string([
            regexp_replace(upper(coalesce(piece, '')), '[^\pL\pN_-]', '', 'g')
            FOR piece IN [aircraft.manufacturer, aircraft.model, serial_number]
        ], '|') AS airframe_id,
        serial_number, transponder_code, unique_regulatory_id, manufacturing_year, status, expiration_date,
        aircraft_type AS aircraft_type_2, engine_type AS engine_type_2,
        registrant.type AS registrant_type, registrant.name AS registrant_name, registrant.street AS registrant_street,
        registrant.city AS registrant_city, registrant.state AS registrant_state,
        registrant.county AS registrant_county,
        aircraft.manufacturer AS aircraft_manufacturer, aircraft.model AS aircraft_model,
        aircraft.type AS aircraft_type, aircraft.seats AS aircraft_seats,
        engine.manufacturer AS engine_manufacturer, engine.model AS engine_model, engine.type AS engine_type,
        certification.classification AS certificate_classification,
        CASE WHEN certification.operations IS NOT NULL THEN concat('[', array_to_string([
            if(contains(item, ''''), '"' || item || '"', '''' || item || '''')
            FOR item IN certification.operations IF item IS NOT NULL
        ], ', '), ']') END AS certificate_operations
    FROM registry_snapshots
)
