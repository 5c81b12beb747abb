SELECT nullif(COLUMNS('^terminal_'), ''), effective_from, effective_to, deleted_flg FROM terminal_history
