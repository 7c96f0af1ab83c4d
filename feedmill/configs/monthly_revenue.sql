-- Entries are summed per payer and month before the join, so no payer is hot in it.
WITH payers AS (
    SELECT trunc(period, 'MONTH') AS month_start, user_id, count(*) AS entries, sum(amount) AS total
    FROM revenue
    WHERE period IS NOT NULL AND amount >= CAST(:min_amount AS DECIMAL(18, 2))
    GROUP BY ALL
),
accounts AS (
    SELECT DISTINCT id FROM app_users
)
SELECT
    month_start,
    accounts.id IS NOT NULL AS known_user,
    sum(entries) AS entries,
    CAST(sum(total) AS DOUBLE) AS total
FROM payers
LEFT JOIN accounts ON accounts.id = payers.user_id
GROUP BY ALL;
