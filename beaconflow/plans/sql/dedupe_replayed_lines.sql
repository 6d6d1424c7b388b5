-- One row per log position (rows sharing a position are identical).
SELECT DISTINCT topic, "partition", "offset", arrival_ts, line FROM log_lines
