-- Brand mart copy of tickets: business names starting with the brand, ignoring case.
SELECT * FROM ({tickets}) m WHERE starts_with(lower(business_name), 'juniper mart')
