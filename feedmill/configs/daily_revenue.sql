SELECT period, sum(amount) AS total
FROM revenue
WHERE period IS NOT NULL AND amount IS NOT NULL
GROUP BY period;
