-- uses: _p2_rules _error_log
SELECT day, ErrorType, n,
       sum(n) OVER (PARTITION BY day ORDER BY ErrorType DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS bottom,
       sum(n) OVER (PARTITION BY day ORDER BY ErrorType DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top,
       sum(n) OVER (PARTITION BY day ORDER BY ErrorType DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 10 AS in_view
FROM err_daily
