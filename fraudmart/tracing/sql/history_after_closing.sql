-- uses: closed_old_versions
SELECT * FROM closed_old_versions
