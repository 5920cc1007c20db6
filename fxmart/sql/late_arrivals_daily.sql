-- Per transaction day: arrivals, late ones, steps that only late rows hold, and the longest delay.
WITH a AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day, CAST(arrived_at AS DATE) > CAST(transaction_dt AS DATE) AS late
    FROM transfer_arrivals
    WHERE transaction_dt IS NOT NULL
),
lost AS (
    SELECT day, count(*) AS lost_steps
    FROM (
        SELECT day, operation_id, status, transaction_dt FROM a WHERE late
        EXCEPT
        SELECT day, operation_id, status, transaction_dt FROM a WHERE NOT late
    )
    GROUP BY day
)
SELECT
    a.day,
    count(*) AS n_rows,
    count(*) FILTER (late) AS late_rows,
    coalesce(any_value(lost.lost_steps), 0) AS lost_steps,
    CAST(max(CASE WHEN late THEN date_diff('day', a.day, CAST(arrived_at AS DATE)) ELSE 0 END) AS INTEGER) AS max_delay_days,
    max(arrived_at) AS last_arrival
FROM a LEFT JOIN lost USING (day)
GROUP BY a.day
