SELECT incident_number, max(COLUMNS('^change_(?:number|type|risk)')) AS 'overlapping_\0'
FROM $change_window_matches
GROUP BY ALL
