-- uses: operation_clients
SELECT * FROM operation_clients WHERE valid_to < trans_date OR passport_valid_to < trans_date
