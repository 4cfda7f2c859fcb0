-- Plays that give no fact, with the reason.
lookup AS (SELECT song_id, min(run_date) AS first_charted FROM snap GROUP BY song_id)
SELECT p.play_id, p.run_date, p.user_id, p.song_id, p.played_at,
       CASE WHEN p.played_at IS NULL THEN 'null_played_at'
            WHEN p.song_id IS NULL THEN 'null_song'
            WHEN l.first_charted > p.run_date THEN 'not_yet_charted'
            WHEN l.first_charted IS NULL THEN 'never_charted' END AS reason
FROM plays p LEFT JOIN lookup l ON l.song_id = p.song_id
WHERE p.played_at IS NULL OR p.song_id IS NULL OR l.first_charted IS NULL OR l.first_charted > p.run_date
