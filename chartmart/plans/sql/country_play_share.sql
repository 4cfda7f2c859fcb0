-- Loaded plays and listeners by normalised listener country, with each country's share of plays.
lookup AS (
  SELECT song_id, min(run_date) AS first_charted FROM snap GROUP BY song_id
),
fact AS (
  SELECT p.user_id FROM plays p JOIN lookup l ON l.song_id = p.song_id
  WHERE p.played_at IS NOT NULL AND l.first_charted <= p.run_date
),
listener AS (
  SELECT user_id, any_value(country) AS country FROM listeners GROUP BY user_id
),
classed AS (
  SELECT f.user_id,
         CASE WHEN f.user_id IS NULL OR coalesce(upper(trim(l.country)), '') = '' THEN 'unknown'
              ELSE upper(trim(l.country)) END AS country
  FROM fact f LEFT JOIN listener l ON l.user_id = f.user_id
),
grouped AS (
  SELECT country, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM classed GROUP BY country
)
SELECT country, plays, listeners, CAST(plays AS DOUBLE) / sum(plays) OVER () AS share FROM grouped
