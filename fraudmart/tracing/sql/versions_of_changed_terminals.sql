-- uses: adopted_history, snapshot_diff
SELECT * FROM adopted_history WHERE terminal_id IN (SELECT terminal_id FROM snapshot_diff WHERE change_type <> 'new')
