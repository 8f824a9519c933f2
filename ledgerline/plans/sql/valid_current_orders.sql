-- Valid current orders with local opening time and date.
SELECT *, openedDate - INTERVAL 7 HOUR AS opened_local, CAST(openedDate - INTERVAL 7 HOUR AS DATE) AS business_date
FROM ({latest_pos_orders}) o
WHERE deleted = false AND voidDate IS NULL AND createdInTestMode = false
