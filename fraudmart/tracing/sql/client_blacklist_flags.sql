-- uses: current_clients, current_blacklist
SELECT client_id, passport_num,
       coalesce(passport_num IN (SELECT passport_num FROM current_blacklist), false) AS blacklisted
FROM current_clients
