-- Per run date and song: charts and distinct markets carrying it, and its best position.
SELECT s.run_date, s.song_id, count(*) AS charts, count(DISTINCT c.market) AS markets,
       min(s.position) AS best_position
FROM snap s JOIN charts c ON c.chart_id = s.chart_id
GROUP BY s.run_date, s.song_id
