-- Per chart and day: landed and accepted payloads and the chosen one.
SELECT v.chart_id, v.run_date, count(*) AS landed, count(*) FILTER (WHERE v.reason IS NULL) AS accepted,
       max(c.payload_id) AS payload_id, max(c.payload_id) IS NOT NULL AS is_run
FROM payload_verdict v LEFT JOIN chosen c ON c.chart_id = v.chart_id AND c.run_date = v.run_date
GROUP BY v.chart_id, v.run_date
