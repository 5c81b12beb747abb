-- uses: client_attribute_changes
SELECT client_id, snapshot_date, bool_or(old_value IS NOT NULL AND new_value IS NOT NULL) AS seen_by_legacy
FROM client_attribute_changes
GROUP BY client_id, snapshot_date
