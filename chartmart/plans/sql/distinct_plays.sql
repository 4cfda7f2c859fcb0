-- One row per play id: re-deliveries are identical rows.
SELECT DISTINCT play_id, user_id, song_id, played_at, run_date FROM plays
