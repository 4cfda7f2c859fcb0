-- The run snapshot as ingested: one row per item of each run's accepted payload.
SELECT * FROM snap
