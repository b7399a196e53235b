-- uses: last_steps
SELECT * FROM last_steps
