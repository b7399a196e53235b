-- uses: stalled_counts
SELECT product_id, stalled FROM stalled_counts
