-- Distinct partitions seen per topic.
SELECT topic, count(DISTINCT "partition") AS n_partitions FROM log_lines GROUP BY topic
