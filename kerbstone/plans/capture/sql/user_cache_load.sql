-- uses: current_entries
SELECT machine_uid, entry_no, user_id, email, display_name, created_at,
       if(user_id = active_id AND active_id <> '', '*', '') AS marker
FROM current_entries
