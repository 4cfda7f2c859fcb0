-- Distinct plays and listeners per clock hour of all plays with a time.
SELECT CAST(year(played_at) AS BIGINT) * 1000000 + month(played_at) * 10000 + day(played_at) * 100
         + hour(played_at) AS date_id,
       count(DISTINCT play_id) AS plays, count(DISTINCT user_id) AS listeners
FROM plays WHERE played_at IS NOT NULL GROUP BY 1
