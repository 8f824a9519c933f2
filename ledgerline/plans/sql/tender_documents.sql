-- Documents of accepted order pages with payments (helper).
WITH api_responses AS (SELECT * FROM tender_responses WHERE feed = 'orders')
SELECT * FROM ({landed_documents})
