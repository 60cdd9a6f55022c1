SELECT * REPLACE (lower(trim(hostname, ' ')) AS hostname, lower(trim(fqdn, ' ')) AS fqdn)
FROM devices
