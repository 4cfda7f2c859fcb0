-- Albums with their first day's smallest attribute combination.
SELECT album_id,
       arg_min(album_name, (run_date, album_name, album_release_date, album_total_tracks)) AS album_name,
       arg_min(album_release_date, (run_date, album_name, album_release_date, album_total_tracks)) AS album_release_date,
       arg_min(album_total_tracks, (run_date, album_name, album_release_date, album_total_tracks)) AS album_total_tracks,
       min(run_date) AS valid_from
FROM snap GROUP BY album_id
