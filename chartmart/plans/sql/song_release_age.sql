-- Loaded plays, listeners and albums by the album's age in whole years at play time.
lookup AS (
  SELECT song_id, min(run_date) AS first_charted,
         arg_min(album_id, (run_date, chart_id, position)) AS album_id
  FROM snap GROUP BY song_id
),
album_dates AS (
  SELECT album_id,
         arg_min(album_release_date, (run_date, album_name, album_release_date, album_total_tracks)) AS released
  FROM snap GROUP BY album_id
),
aged AS (
  SELECT p.user_id, l.album_id,
         CAST(year(p.played_at) - year(a.released)
              - CASE WHEN month(p.played_at) * 100 + day(p.played_at) < month(a.released) * 100 + day(a.released)
                     THEN 1 ELSE 0 END AS INTEGER) AS age_years
  FROM plays p JOIN lookup l ON l.song_id = p.song_id
  LEFT JOIN album_dates a ON a.album_id = l.album_id
  WHERE p.played_at IS NOT NULL AND l.first_charted <= p.run_date
)
SELECT age_years, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT album_id) AS albums
FROM aged GROUP BY age_years
