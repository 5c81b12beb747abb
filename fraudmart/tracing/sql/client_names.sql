-- uses: current_clients
SELECT client_id, fio FROM current_clients
