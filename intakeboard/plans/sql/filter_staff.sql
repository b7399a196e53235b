-- uses: counted_applications
SELECT * EXCLUDE (status) FROM counted_applications
