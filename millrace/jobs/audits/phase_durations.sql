WITH found AS (
    SELECT regexp_extract(
        body,
        '\[trace\]\s+ckpt=(\d{1,18})\s+op=(\S+)\s+task=(\d{1,18}/\d{1,18})\s+phase=(\S+)\s+t=(\d{1,18})(?:\D|$)',
        ['ckpt', 'op', 'task', 'phase', 't']
    ) AS f
    FROM topic_records
    WHERE topic = 'task-logs'
), traces AS (
    SELECT try_cast(f.ckpt AS BIGINT) AS ckpt, f.op, f.task, f.phase, try_cast(f.t AS BIGINT) AS t
    FROM found
    WHERE f.ckpt <> ''
), tasks AS (
    SELECT ckpt, op, min(t) AS began, max(t) AS ended,
        max(t) FILTER (phase = 'SNAPSHOT_END') - min(t) FILTER (phase = 'SNAPSHOT_START') AS duration
    FROM traces
    GROUP BY ckpt, op, task
)
SELECT ckpt, op, min(began) - min(min(began)) OVER by_run AS first_offset_ms,
    max(max(ended)) OVER by_run - min(min(began)) OVER by_run AS total_ms,
    count(duration) AS task_count, avg(duration) AS mean_ms,
    sum(sum(duration)) OVER by_op / sum(count(duration)) OVER by_op AS op_mean_ms
FROM tasks
GROUP BY ckpt, op
WINDOW by_run AS (PARTITION BY ckpt), by_op AS (PARTITION BY op)
