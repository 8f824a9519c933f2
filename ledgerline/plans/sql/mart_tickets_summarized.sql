-- Brand mart copy of tickets_summarized: business names starting with the brand, ignoring case.
SELECT * FROM ({tickets_summarized}) m WHERE starts_with(lower(business_name), 'juniper mart')
