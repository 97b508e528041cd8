-- csv_export_currencies: source rate updates of 2025-09-15 after a CSV round trip.
SELECT * FROM src_currencies
WHERE date_update >= TIMESTAMP '2025-09-15 00:00:00' AND date_update < TIMESTAMP '2025-09-16 00:00:00'
