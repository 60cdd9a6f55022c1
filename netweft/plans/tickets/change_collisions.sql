WITH named AS $device_changes
SELECT own.change_number, device_id, own.effective_start_ts, count(*) AS other_changes
FROM named AS own JOIN named AS other USING (device_id)
WHERE own.change_number <> other.change_number AND own.effective_start_ts <= own.effective_end_ts
  AND own.effective_start_ts BETWEEN other.effective_start_ts AND other.effective_end_ts
GROUP BY ALL
