SELECT to_timestamp(epoch_ms(f.written_at) // 3600000 * 3600) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS deliveries, count(DISTINCT seq) AS changes,
       count(DISTINCT seq) FILTER (c.valid AND c.op = 'index') AS indexed,
       count(DISTINCT seq) FILTER (c.op = 'delete') AS deleted,
       count(DISTINCT seq) FILTER (NOT c.valid) AS rejected
FROM doc_feed f JOIN {{parsed_changes}} c USING (seq)
GROUP BY ALL
