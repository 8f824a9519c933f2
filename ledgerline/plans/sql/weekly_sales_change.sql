-- Week-over-week net sales change per business, empty weeks as zero.
WITH f AS (SELECT *, CAST(business_date - CAST(isodow(business_date) - 1 AS INTEGER) AS DATE) AS wk FROM ({order_facts}) WHERE business_date IS NOT NULL),
w AS (SELECT business_id, wk, sum(net_sales) AS ns, count(*) AS n FROM f GROUP BY ALL),
span AS (SELECT business_id, min(wk) AS lo, max(wk) AS hi FROM w GROUP BY ALL),
weeks AS (SELECT business_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
x AS (
  SELECT weeks.business_id, weeks.week_start, coalesce(w.ns, 0) AS net_sales, coalesce(w.n, 0) AS orders
  FROM weeks LEFT JOIN w ON w.business_id = weeks.business_id AND w.wk = weeks.week_start
)
SELECT *, lag(net_sales) OVER (PARTITION BY business_id ORDER BY week_start) AS prev_net_sales,
       CASE WHEN lag(net_sales) OVER (PARTITION BY business_id ORDER BY week_start) <> 0
            THEN (net_sales - lag(net_sales) OVER (PARTITION BY business_id ORDER BY week_start))
                 / lag(net_sales) OVER (PARTITION BY business_id ORDER BY week_start) * 100 END AS change_pct
FROM x
