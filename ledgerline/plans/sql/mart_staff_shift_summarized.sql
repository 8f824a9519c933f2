-- Brand mart copy of staff_shift_summarized: business names starting with the brand, ignoring case.
SELECT * FROM ({staff_shift_summarized}) m WHERE starts_with(lower(business_name), 'juniper mart')
