-- uses: blacklist_rows
SELECT COLUMNS(*)::VARCHAR FROM blacklist_rows
