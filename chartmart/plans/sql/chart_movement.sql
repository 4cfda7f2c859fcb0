-- Per run: new, stayed, re-entered, exited and still-out songs, by brute force over run pairs.
runs AS (SELECT chart_id, run_date, row_number() OVER (PARTITION BY chart_id ORDER BY run_date) AS idx
         FROM (SELECT DISTINCT chart_id, run_date FROM snap)),
pres AS (SELECT s.chart_id, s.song_id, r.idx FROM snap s JOIN runs r USING (chart_id, run_date)),
songs AS (SELECT chart_id, song_id, min(idx) AS first_idx FROM pres GROUP BY ALL),
grid AS (SELECT r.chart_id, r.run_date, r.idx, s.song_id, s.first_idx,
                EXISTS (SELECT 1 FROM pres p WHERE p.chart_id = r.chart_id AND p.song_id = s.song_id AND p.idx = r.idx) AS now,
                EXISTS (SELECT 1 FROM pres p WHERE p.chart_id = r.chart_id AND p.song_id = s.song_id AND p.idx = r.idx - 1) AS prev
         FROM runs r JOIN songs s ON s.chart_id = r.chart_id)
SELECT chart_id, run_date,
       count(*) FILTER (WHERE now AND first_idx = idx) AS new_songs,
       count(*) FILTER (WHERE now AND prev) AS stayed,
       count(*) FILTER (WHERE now AND NOT prev AND first_idx < idx) AS reentered,
       count(*) FILTER (WHERE prev AND NOT now) AS exited,
       count(*) FILTER (WHERE first_idx < idx - 1 AND NOT prev AND NOT now) AS still_out
FROM grid GROUP BY chart_id, run_date
