-- Common table expressions: payloads parsed, gated and chosen, and the run snapshot rows.
payload_json AS (
  SELECT p.payload_id, p.chart_id, p.run_date, p.landed_at, c.chart_size AS n,
         CASE WHEN json_valid(p.body) THEN CAST(p.body AS JSON) END AS j
  FROM chart_payloads p JOIN charts c ON c.chart_id = p.chart_id
),
payload_kind AS (
  SELECT *,
         j IS NOT NULL AND json_type(j) = 'OBJECT'
           AND NOT list_contains(json_keys(j), 'error')
           AND coalesce(json_type(j, '$.items') = 'ARRAY', false) AS is_page
  FROM payload_json
),
kept_index AS (
  SELECT payload_id, unnest(range(least(CAST(json_array_length(j, '$.items') AS BIGINT), n))) AS i
  FROM payload_kind WHERE is_page
),
kept_item AS (
  SELECT k.payload_id, CAST(x.i + 1 AS INTEGER) AS position,
         json_extract(k.j, '$.items[' || CAST(x.i AS VARCHAR) || ']') AS item
  FROM kept_index x JOIN payload_kind k ON k.payload_id = x.payload_id
),
kept_field AS (
  SELECT payload_id, position,
         coalesce(json_type(item, '$.track'), 'NULL') <> 'NULL' AS has_track,
         json_extract_string(item, '$.track.id') AS song_id,
         json_extract_string(item, '$.track.name') AS song_name,
         json_extract_string(item, '$.track.artists[0].name') AS artist_name,
         json_extract_string(item, '$.track.artists[0].id') AS artist_id,
         json_array_length(item, '$.track.artists') AS artist_count,
         TRY_CAST(json_extract_string(item, '$.track.duration_ms') AS BIGINT) AS song_duration_ms,
         TRY_CAST(json_extract_string(item, '$.track.popularity') AS INTEGER) AS popularity,
         TRY_CAST(json_extract_string(item, '$.track.explicit') AS BOOLEAN) AS explicit,
         TRY_CAST(json_extract_string(item, '$.track.track_number') AS INTEGER) AS number_on_album,
         json_extract_string(item, '$.track.album.id') AS album_id,
         json_extract_string(item, '$.track.album.name') AS album_name,
         json_extract_string(item, '$.track.album.release_date') AS raw_release_date,
         TRY_CAST(json_extract_string(item, '$.track.album.total_tracks') AS INTEGER) AS album_total_tracks
  FROM kept_item
),
payload_gate AS (
  SELECT k.payload_id, k.chart_id, k.run_date, k.landed_at, k.n, k.is_page,
         count(f.payload_id) AS kept_items,
         count(DISTINCT f.song_id) + max(CASE WHEN f.payload_id IS NOT NULL AND f.song_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
         coalesce(bool_or(f.payload_id IS NOT NULL AND (NOT f.has_track OR f.song_id IS NULL OR f.album_id IS NULL
                          OR coalesce(f.artist_count, 0) = 0 OR f.artist_id IS NULL)), false) AS null_key
  FROM payload_kind k LEFT JOIN kept_field f ON f.payload_id = k.payload_id
  GROUP BY ALL
),
payload_verdict AS (
  SELECT *, CASE WHEN NOT is_page THEN 'malformed'
                 WHEN null_key THEN 'null_key'
                 WHEN kept_items <> n THEN 'wrong_size'
                 WHEN distinct_ids < n THEN 'duplicate_id' END AS reason
  FROM payload_gate
),
chosen AS (
  SELECT chart_id, run_date, payload_id FROM (
    SELECT *, row_number() OVER (PARTITION BY chart_id, run_date ORDER BY landed_at DESC, payload_id DESC) AS rk
    FROM payload_verdict WHERE reason IS NULL) WHERE rk = 1
),
snap AS (
  SELECT c.chart_id, c.run_date, f.position, f.payload_id, f.song_id, f.song_name, f.artist_name, f.artist_id,
         f.song_duration_ms, f.popularity, f.explicit, f.number_on_album, f.album_id, f.album_name,
         CASE WHEN length(f.raw_release_date) = 10 THEN CAST(try_strptime(f.raw_release_date, '%Y-%m-%d') AS DATE)
              WHEN length(f.raw_release_date) = 4 AND regexp_full_match(f.raw_release_date, '[0-9]{4}')
                THEN CAST(try_strptime(f.raw_release_date || '-01-01', '%Y-%m-%d') AS DATE) END AS album_release_date,
         f.album_total_tracks
  FROM chosen c JOIN kept_field f ON f.payload_id = c.payload_id
)
