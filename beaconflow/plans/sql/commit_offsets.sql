-- Ledger rows of cg_box_rt for the batch arriving in [2026-11-08, 2026-11-09), committed at its end.
SELECT 'cg_box_rt' AS group_name, topic AS topic_name, "partition" AS partition_num,
       max("offset") + 1 AS until_offset,
       (SELECT coalesce(max(commit_seq), 0) + 1 FROM offset_commits WHERE group_name = 'cg_box_rt') AS commit_seq,
       TIMESTAMP '2026-11-09 00:00:00' AS committed_at
FROM log_lines
WHERE arrival_ts >= TIMESTAMP '2026-11-08 00:00:00' AND arrival_ts < TIMESTAMP '2026-11-09 00:00:00'
GROUP BY topic, "partition"
