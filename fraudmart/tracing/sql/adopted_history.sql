SELECT * REPLACE (strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
                  strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM terminal_history
