-- uses: leg_candidates
SELECT * FROM leg_candidates WHERE start_diff_s < 5400
