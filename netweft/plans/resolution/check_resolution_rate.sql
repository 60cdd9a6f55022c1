SELECT *, if(incidents = 0, 0, resolved / incidents) AS actual_resolution_rate,
       0.8::DOUBLE AS minimum_resolution_rate,
       actual_resolution_rate >= minimum_resolution_rate AS passed
FROM $resolution_summary
