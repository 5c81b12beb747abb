-- uses: adopted_history
SELECT * FROM adopted_history WHERE effective_to = '9999-12-31 23:59:59'
