-- The grouping that the collector's parser found, which the templates should recover.
SELECT mnemonic, count(raw_message) AS messages FROM syslog_events GROUP BY ALL
