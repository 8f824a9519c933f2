-- Brand mart copy of staff_time_entry: business names starting with the brand, ignoring case.
SELECT * FROM ({staff_time_entry}) m WHERE starts_with(lower(business_name), 'juniper mart')
