SELECT date_trunc('week', tradedate)::DATE AS week_start, min(tradedate) AS start_time, max(tradedate) AS end_time
FROM index_returns
WHERE tradedate IS NOT NULL
GROUP BY week_start
