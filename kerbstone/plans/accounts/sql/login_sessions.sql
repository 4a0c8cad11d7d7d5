-- uses: final_sessions
SELECT * EXCLUDE (displaced_by) FROM final_sessions
