-- One row per clock hour in which a play happened.
SELECT DISTINCT CAST(year(played_at) AS BIGINT) * 1000000 + month(played_at) * 10000 + day(played_at) * 100
         + hour(played_at) AS date_id,
       CAST(year(played_at) AS INTEGER) AS year, CAST(month(played_at) AS INTEGER) AS month,
       CAST(day(played_at) AS INTEGER) AS day_numerical, CAST(hour(played_at) AS INTEGER) AS hour
FROM plays WHERE played_at IS NOT NULL
