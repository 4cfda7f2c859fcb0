-- Per listener: distinct play ids and songs, first and last play time.
SELECT user_id, count(DISTINCT play_id) AS plays, count(DISTINCT song_id) AS songs,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM plays WHERE user_id IS NOT NULL GROUP BY user_id
