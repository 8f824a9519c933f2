-- Brand mart copy of ticket_items: business names starting with the brand, ignoring case.
SELECT * FROM ({ticket_items}) m WHERE starts_with(lower(business_name), 'juniper mart')
