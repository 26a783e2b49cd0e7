-- Positions heard on the UTC day of their export.
SELECT export_date AS day, * FROM positions WHERE make_timestamp(epoch_us(event_time))::DATE = export_date
