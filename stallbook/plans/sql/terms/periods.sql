-- The reporting months that the queries ask about, each with the month before.
SELECT strftime(day, '%Y-%m') AS report_month,
       strftime(day - INTERVAL 1 MONTH, '%Y-%m') AS month_before
FROM generate_series(DATE '2017-01-01', DATE '2018-02-01', INTERVAL 1 MONTH) AS months(day)
