-- Days whose net sales deviate from the business's weekday median by a robust z-score above 3.5.
WITH d AS (SELECT business_id, business_date, daily_net_sales::DOUBLE AS x, isodow(business_date) AS wd FROM ({daily_net_sales})),
m AS (SELECT business_id, wd, median(x) AS m FROM d GROUP BY ALL),
dm AS (SELECT d.*, m.m FROM d JOIN m USING (business_id, wd)),
mad AS (SELECT business_id, wd, median(abs(x - m)) AS mad FROM dm GROUP BY ALL),
z AS (SELECT dm.*, (x - m) / (1.4826 * mad.mad) AS robust_z FROM dm JOIN mad USING (business_id, wd) WHERE mad.mad <> 0)
SELECT business_id, business_date, x AS net_sales, m AS weekday_median, robust_z FROM z WHERE abs(robust_z) > 3.5
