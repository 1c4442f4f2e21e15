"""Reference SQL (DuckDB dialect) for the descriptive jobs in ``analytics.py``.

Each constant is a complete query over the input tables registered as views
under their own names. Queries whose result depends on a fitted model or an
estimate (p-values, approximate counts) have no constant here.
"""

from salescope.plans.customer_sql import PROFILES, VALID_SALES

_CELLS = """,
act AS (SELECT customer_id, CAST(date_trunc('month', ts) AS DATE) AS p, sum(revenue) AS rev
        FROM sales GROUP BY 1, 2),
c AS (SELECT *, min(p) OVER (PARTITION BY customer_id) AS cohort FROM act),
cells AS (SELECT cohort, CAST(date_diff('month', cohort, p) + 1 AS INTEGER) AS period_index,
                 count(*) AS customers, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
          FROM c GROUP BY 1, 2)"""

COHORT_RETENTION_SQL = "WITH " + VALID_SALES + _CELLS + """
SELECT cohort, period_index, customers,
  customers / max(CASE WHEN period_index = 1 THEN customers END) OVER (PARTITION BY cohort) AS retention
FROM cells"""

COHORT_SPEND_SQL = "WITH " + VALID_SALES + _CELLS + """
SELECT cohort, period_index, revenue, customers, CAST(revenue AS DOUBLE) / customers AS avg_spend FROM cells"""

COMPARE_PERIODS_SQL = "WITH " + VALID_SALES + """,
inp AS (SELECT p.period, s.* FROM report_periods p JOIN sales s
        ON CAST(s.ts AS DATE) BETWEEN p.start_date AND p.end_date),
st AS (SELECT period, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
              count(DISTINCT customer_id) AS active_customers, count(*) AS lines FROM inp GROUP BY 1),
fd AS (SELECT customer_id, CAST(min(ts) AS DATE) AS d FROM sales GROUP BY 1),
nw AS (SELECT p.period, count(*) AS new_customers FROM report_periods p JOIN fd
       ON fd.d BETWEEN p.start_date AND p.end_date GROUP BY 1)
SELECT p.period, CAST(coalesce(st.revenue, 0) AS DECIMAL(38,2)) AS revenue,
  coalesce(active_customers, 0) AS active_customers, coalesce(lines, 0) AS lines,
  CASE WHEN lines > 0 THEN CAST(st.revenue AS DOUBLE) / lines ELSE 0.0 END AS avg_line_value,
  coalesce(new_customers, 0) AS new_customers
FROM report_periods p LEFT JOIN st USING (period) LEFT JOIN nw USING (period)"""

PORTFOLIO_REPORT_BY_PERIOD_SQL = "WITH " + PROFILES + """,
pc AS (SELECT p.period, s.customer_id, sum(s.revenue) AS rev FROM report_periods p JOIN sales s
       ON CAST(s.ts AS DATE) BETWEEN p.start_date AND p.end_date GROUP BY 1, 2),
st AS (SELECT period, count(*) AS customers, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
              avg(pr.clv) AS mean_clv, count(*) FILTER (WHERE pr.segment = 'Champions') AS champions
       FROM pc LEFT JOIN profiles pr USING (customer_id) GROUP BY 1)
SELECT p.period, coalesce(customers, 0) AS customers, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
  mean_clv, coalesce(champions, 0) AS champions
FROM report_periods p LEFT JOIN st USING (period)"""

VALUE_MIGRATION_SQL = "WITH " + PROFILES + """,
e AS (SELECT quantile_cont(clv, 1.0 / 3) AS e1, quantile_cont(clv, 2.0 / 3) AS e2,
             min(clv) AS mn, max(clv) AS mx FROM profiles),
t AS (SELECT customer_id,
        CASE WHEN (SELECT mn = e1 OR mn = e2 OR mn = mx OR e1 = e2 OR e1 = mx OR e2 = mx FROM e) THEN 'Single Tier'
             WHEN clv <= (SELECT e1 FROM e) THEN 'Low' WHEN clv <= (SELECT e2 FROM e) THEN 'Mid'
             ELSE 'High' END AS tier
      FROM profiles),
act AS (SELECT s.customer_id, bool_or(p.period = '2024-H1') AS in1, bool_or(p.period = '2024-H2') AS in2
        FROM sales s JOIN report_periods p ON p.period IN ('2024-H1', '2024-H2')
          AND CAST(s.ts AS DATE) BETWEEN p.start_date AND p.end_date GROUP BY 1)
SELECT CASE WHEN in1 THEN tier ELSE 'New' END AS from_state,
       CASE WHEN in2 THEN tier ELSE 'Inactive' END AS to_state, count(*) AS customers
FROM t JOIN act USING (customer_id) GROUP BY 1, 2"""

SALES_SUMMARY_SQL = "WITH " + VALID_SALES + """,
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS m, sum(revenue) AS r FROM sales GROUP BY 1),
pr AS (SELECT stock_code, sum(revenue) AS r FROM sales GROUP BY 1)
SELECT CAST((SELECT sum(revenue) FROM sales) AS DECIMAL(38,2)) AS total_revenue,
  (SELECT m FROM m ORDER BY r DESC, m LIMIT 1) AS best_month,
  (SELECT stock_code FROM pr ORDER BY r DESC, stock_code LIMIT 1) AS best_product,
  (SELECT max(ts) FROM sales) AS latest_ts"""

PRODUCT_PERFORMANCE_SQL = "WITH " + VALID_SALES + """,
st AS (SELECT stock_code, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
              CAST(sum(net_profit) AS DECIMAL(38,4)) AS profit, count(DISTINCT customer_id) AS customers,
              CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines FROM sales GROUP BY 1)
SELECT *, CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 AS margin_pct,
  CAST(row_number() OVER (ORDER BY revenue DESC, stock_code) AS INTEGER) AS revenue_rank FROM st"""

PRODUCT_SEGMENT_MIX_SQL = "WITH " + PROFILES + """,
b AS (SELECT DISTINCT stock_code, customer_id FROM sales),
c AS (SELECT stock_code, segment, count(*) AS buyers FROM b JOIN profiles USING (customer_id) GROUP BY 1, 2),
segs AS (SELECT unnest(['Champions', 'Potential Champions', 'Loyal', 'At Risk', 'Lost']) AS segment),
g AS (SELECT DISTINCT stock_code FROM sales)
SELECT g.stock_code, segs.segment, coalesce(c.buyers, 0) AS buyers
FROM g CROSS JOIN segs LEFT JOIN c ON c.stock_code = g.stock_code AND c.segment = segs.segment"""

SEGMENT_TOP_PRODUCTS_SQL = "WITH " + PROFILES + """,
per AS (SELECT segment, stock_code, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
        FROM sales JOIN profiles USING (customer_id) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code) AS INTEGER) AS rank
      FROM per)
SELECT segment, rank, stock_code, revenue FROM r WHERE rank <= 10"""

CATEGORY_PERFORMANCE_SQL = "WITH " + VALID_SALES + """
SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(net_profit) AS DECIMAL(38,4)) AS profit,
  count(DISTINCT customer_id) AS customers, count(*) AS lines, count(DISTINCT stock_code) AS products,
  CAST(CAST(sum(net_profit) AS DECIMAL(38,4)) AS DOUBLE) / CAST(CAST(sum(revenue) AS DECIMAL(38,2)) AS DOUBLE) * 100 AS margin_pct,
  CAST(CAST(sum(revenue) AS DECIMAL(38,2)) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer
FROM sales WHERE category IS NOT NULL GROUP BY 1"""

CATEGORY_LIFECYCLE_SQL = "WITH " + VALID_SALES + """
SELECT CAST(last_day(ts) AS DATE) AS month, category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
  count(DISTINCT customer_id) AS customers, CAST(sum(net_profit) AS DECIMAL(38,4)) AS profit,
  CASE WHEN sum(revenue) > 0 THEN CAST(sum(net_profit) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) * 100 ELSE 0.0 END
    AS margin_pct
FROM sales WHERE category IS NOT NULL GROUP BY 1, 2"""

CATEGORY_SEGMENT_MIX_SQL = "WITH " + PROFILES + """,
b AS (SELECT DISTINCT category, customer_id FROM sales WHERE category IS NOT NULL),
c AS (SELECT category, segment, count(*) AS buyers FROM b JOIN profiles USING (customer_id) GROUP BY 1, 2)
SELECT category, segment, buyers, buyers / sum(buyers) OVER (PARTITION BY category) * 100 AS share_pct FROM c"""

TRANSITIONS = VALID_SALES + """,
l AS (SELECT customer_id, category,
        row_number() OVER (PARTITION BY customer_id ORDER BY ts, invoice_no, line_no) AS rn
      FROM sales WHERE category IS NOT NULL),
p AS (SELECT customer_id, max(CASE WHEN rn = 1 THEN category END) AS f, max(CASE WHEN rn = 2 THEN category END) AS t
      FROM l WHERE rn <= 2 GROUP BY 1 HAVING count(*) = 2),
c AS (SELECT f AS from_category, t AS to_category, count(*) AS customers FROM p GROUP BY 1, 2),
tr AS (SELECT *, customers / sum(customers) OVER (PARTITION BY from_category) AS share FROM c)"""

CATEGORY_TRANSITIONS_SQL = "WITH " + TRANSITIONS + "\nSELECT * FROM tr"

NEXT_CATEGORY_SQL = "WITH " + TRANSITIONS + """
SELECT from_category,
  CAST(row_number() OVER (PARTITION BY from_category ORDER BY share DESC, to_category) AS INTEGER) AS rank,
  to_category, share
FROM tr WHERE to_category <> from_category AND share > 0"""

SWITCHES = VALID_SALES + """,
b AS (SELECT max(ts) AS t FROM sales),
w AS (SELECT t, t - INTERVAL 6 MONTH AS l0, t - INTERVAL 6 MONTH - INTERVAL 1 DAY AS e1 FROM b),
w2 AS (SELECT *, e1 - INTERVAL 6 MONTH AS e0 FROM w),
tot AS (SELECT customer_id, category,
          CASE WHEN ts BETWEEN l0 AND t THEN 'later' WHEN ts BETWEEN e0 AND e1 THEN 'earlier' END AS win, revenue
        FROM sales, w2 WHERE category IS NOT NULL),
g AS (SELECT customer_id, category, win, sum(revenue) AS rev FROM tot WHERE win IS NOT NULL GROUP BY 1, 2, 3),
e AS (SELECT customer_id, category AS source, rev AS lost FROM g WHERE win = 'earlier'),
l AS (SELECT customer_id, category AS target, rev AS gained FROM g WHERE win = 'later'),
ab AS (SELECT * FROM e WHERE NOT EXISTS
        (SELECT 1 FROM l WHERE l.customer_id = e.customer_id AND l.target = e.source)),
sw AS (SELECT ab.customer_id, source, target, lost, gained FROM ab JOIN l USING (customer_id) WHERE source <> target),
pairs AS (SELECT source, target, count(*) AS switchers, CAST(sum(lost) AS DECIMAL(38,2)) AS lost,
            CAST(sum(gained) AS DECIMAL(38,2)) AS gained, CAST(sum(gained) - sum(lost) AS DECIMAL(38,2)) AS net
          FROM sw GROUP BY 1, 2)"""

CANNIBALIZATION_PAIRS_SQL = "WITH " + SWITCHES + "\nSELECT * FROM pairs"

CANNIBALIZATION_SQL = "WITH " + SWITCHES + """
SELECT 'Garden' AS source, 'Home' AS target, coalesce(switchers, 0) AS switchers,
  CAST(coalesce(lost, 0) AS DECIMAL(38,2)) AS lost, CAST(coalesce(gained, 0) AS DECIMAL(38,2)) AS gained,
  CAST(coalesce(net, 0) AS DECIMAL(38,2)) AS net
FROM (SELECT 1) one LEFT JOIN pairs ON pairs.source = 'Garden' AND pairs.target = 'Home'"""

CUSTOMER_SERIES = VALID_SALES + """,
m AS (SELECT customer_id, CAST(date_trunc('month', ts) AS DATE) AS mth, CAST(sum(revenue) AS DECIMAL(38,2)) AS y
      FROM sales GROUP BY 1, 2),
sp AS (SELECT customer_id, min(mth) AS lo, max(mth) AS hi FROM m GROUP BY 1),
g AS (SELECT customer_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS mth FROM sp),
cms AS (SELECT g.customer_id, CAST(last_day(g.mth) AS DATE) AS ds, CAST(coalesce(m.y, 0) AS DECIMAL(38,2)) AS y
        FROM g LEFT JOIN m USING (customer_id, mth)),
cm AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS mth, CAST(sum(revenue) AS DECIMAL(38,2)) AS y,
         count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units FROM sales GROUP BY 1),
cg AS (SELECT CAST(unnest(generate_series(min(mth), max(mth), INTERVAL 1 MONTH)) AS DATE) AS mth FROM cm),
company AS (SELECT CAST(last_day(cg.mth) AS DATE) AS ds, CAST(coalesce(cm.y, 0) AS DECIMAL(38,2)) AS y,
              coalesce(cm.customers, 0) AS customers, coalesce(cm.units, 0) AS units
            FROM cg LEFT JOIN cm USING (mth))"""

CUSTOMER_MONTHLY_SERIES_SQL = "WITH " + CUSTOMER_SERIES + "\nSELECT * FROM cms"

COMPANY_MONTHLY_SERIES_SQL = "WITH " + CUSTOMER_SERIES + "\nSELECT * FROM company"

LAG_FEATURES_SQL = "WITH " + CUSTOMER_SERIES + """,
f AS (SELECT customer_id, ds, y, CAST(month(ds) AS INTEGER) AS month, CAST(year(ds) AS INTEGER) AS year,
        CAST(quarter(ds) AS INTEGER) AS quarter,
        lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
        lag(y, 4) OVER w AS lag_4, lag(y, 5) OVER w AS lag_5, lag(y, 6) OVER w AS lag_6
      FROM cms WINDOW w AS (PARTITION BY customer_id ORDER BY ds))
SELECT * FROM f WHERE lag_6 IS NOT NULL"""

DECOMPOSITION = CUSTOMER_SERIES + """,
allser AS (SELECT customer_id, ds, CAST(y AS DOUBLE) AS y FROM cms
           UNION ALL SELECT CAST(NULL AS BIGINT), ds, CAST(y AS DOUBLE) FROM company),
s AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
        row_number() OVER (PARTITION BY customer_id ORDER BY ds) - 1 AS t FROM allser),
tr AS (SELECT *, CASE WHEN lag(y, 6) OVER w IS NOT NULL AND lead(y, 6) OVER w IS NOT NULL THEN
          (sum(y) OVER (PARTITION BY customer_id ORDER BY ds ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
           - 0.5 * lag(y, 6) OVER w - 0.5 * lead(y, 6) OVER w) / 12 END AS trend, t % 12 AS pos
       FROM s WHERE n >= 24 WINDOW w AS (PARTITION BY customer_id ORDER BY ds)),
pm AS (SELECT customer_id, pos, avg(y - trend) AS m FROM tr WHERE trend IS NOT NULL GROUP BY 1, 2),
se AS (SELECT customer_id, pos, m - avg(m) OVER (PARTITION BY customer_id) AS seasonal FROM pm),
dec AS (SELECT tr.customer_id, ds, y, trend, seasonal, y - trend - seasonal AS residual
        FROM tr LEFT JOIN se ON tr.customer_id IS NOT DISTINCT FROM se.customer_id AND tr.pos = se.pos)"""

DECOMPOSE_SQL = "WITH " + DECOMPOSITION + "\nSELECT * FROM dec"

TREND_SUMMARY_SQL = "WITH " + DECOMPOSITION + """,
tt AS (SELECT customer_id, ds, trend, row_number() OVER (PARTITION BY customer_id ORDER BY ds) - 1 AS pos
       FROM dec WHERE trend IS NOT NULL)
SELECT customer_id, CASE WHEN arg_max(trend, pos) > arg_min(trend, pos) THEN 'Rising' ELSE 'Falling' END AS direction,
  regr_slope(trend, pos) AS slope
FROM tt GROUP BY 1 HAVING count(*) >= 2"""

SEASONAL_PROFILE_SQL = "WITH " + DECOMPOSITION + """
SELECT customer_id, CAST(month(ds) AS INTEGER) AS month, strftime(ds, '%B') AS month_name, avg(seasonal) AS effect
FROM dec GROUP BY 1, 2, 3"""

WHAT_IF_SQL = "WITH " + CUSTOMER_SERIES + """,
b AS (SELECT ds, CAST(y AS DOUBLE) AS y, CAST(customers AS DOUBLE) AS customers, units FROM company),
mx AS (SELECT max(ds) AS m FROM company)
SELECT 'price' AS scenario, ds, y * 1.1 AS y, customers, units FROM b
UNION ALL SELECT 'customers', ds, y, customers * 1.1, units FROM b
UNION ALL SELECT 'campaign', ds,
  CASE WHEN ds > last_day((SELECT m FROM mx) - INTERVAL 3 MONTH) THEN y * 1.2 ELSE y END, customers, units FROM b
UNION ALL SELECT 'none', ds, y, customers, units FROM b"""

_ECONOMICS = """
  CASE WHEN cost IS NULL THEN NULL WHEN cost <> 0 THEN net_profit / cost * 100
       WHEN net_profit > 0 THEN CAST('inf' AS DOUBLE) ELSE 0.0 END AS roi_pct"""

CAMPAIGN_ROI_SQL = "WITH " + PROFILES + """,
pl AS (SELECT * FROM campaigns WHERE target_segment IS NOT NULL),
j AS (SELECT pl.campaign_id, count(*) AS audience, sum(1.0 - churned) AS p,
        sum(least(1.0, (1.0 - churned) * (1 + uplift_pct / 100))) AS buyers,
        sum(CAST(total_profit AS DOUBLE)) AS pr, sum(CAST(monetary AS DOUBLE)) AS mo, avg(avg_order_value) AS aov
      FROM pl JOIN profiles ON profiles.segment = pl.target_segment GROUP BY 1),
f AS (SELECT pl.campaign_id, pl.target_segment, coalesce(j.audience, 0) AS audience, buyers - p AS extra_buyers,
        buyers * aov AS revenue, j.audience * contact_cost + buyers * aov * discount_pct / 100 AS cost,
        CASE WHEN mo > 0 THEN pr / mo ELSE 0.25 END AS margin
      FROM pl LEFT JOIN j USING (campaign_id)),
n AS (SELECT *, revenue * margin - cost AS net_profit FROM f)
SELECT campaign_id, target_segment, audience, extra_buyers, revenue, cost, net_profit, """ + _ECONOMICS + """
FROM n"""

OPTIMAL_DISCOUNT_SQL = "WITH " + PROFILES + """,
sc AS (SELECT CAST(d AS INTEGER) AS discount_pct, 80 * log10(d + 1) / log10(51) AS uplift_pct FROM range(1, 51) t(d)),
agg AS (SELECT segment, discount_pct, uplift_pct, count(*) AS audience, sum(1.0 - churned) AS p,
          sum(least(1.0, (1.0 - churned) * (1 + uplift_pct / 100))) AS buyers,
          sum(CAST(total_profit AS DOUBLE)) AS pr, sum(CAST(monetary AS DOUBLE)) AS mo, avg(avg_order_value) AS aov
        FROM profiles CROSS JOIN sc GROUP BY 1, 2, 3),
e AS (SELECT *, buyers * aov AS revenue, audience * 1.0 + buyers * aov * discount_pct / 100 AS cost,
        CASE WHEN mo > 0 THEN pr / mo ELSE 0.25 END AS margin FROM agg),
n AS (SELECT *, revenue * margin - cost AS net_profit FROM e),
s AS (SELECT *,
        0.7 * CASE WHEN max(net_profit) OVER w = min(net_profit) OVER w THEN 1.0
                   ELSE (net_profit - min(net_profit) OVER w) / (max(net_profit) OVER w - min(net_profit) OVER w) END
      + 0.3 * CASE WHEN max(uplift_pct) OVER w = min(uplift_pct) OVER w THEN 1.0
                   ELSE (uplift_pct - min(uplift_pct) OVER w) / (max(uplift_pct) OVER w - min(uplift_pct) OVER w) END
        AS score
      FROM n WINDOW w AS (PARTITION BY segment))
SELECT segment, discount_pct, uplift_pct, net_profit, score,
  row_number() OVER (PARTITION BY segment ORDER BY score DESC, discount_pct) = 1 AS is_best FROM s"""

CAMPAIGN_CONVERSION_SQL = "WITH " + VALID_SALES + """,
ls AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_targets),
sz AS (SELECT campaign_id, count(*) AS t FROM ls GROUP BY 1),
h AS (SELECT c.campaign_id, s.customer_id, s.revenue FROM campaigns c
      JOIN ls ON ls.campaign_id = c.campaign_id JOIN sales s ON s.customer_id = ls.customer_id
      WHERE c.follow_days IS NOT NULL AND s.ts BETWEEN c.start_ts AND c.start_ts + to_days(c.follow_days)),
cv AS (SELECT campaign_id, count(DISTINCT customer_id) AS conv, CAST(sum(revenue) AS DECIMAL(38,2)) AS rev
       FROM h GROUP BY 1)
SELECT c.campaign_id, coalesce(sz.t, 0) AS targets,
  CASE WHEN follow_days IS NOT NULL THEN coalesce(conv, 0) END AS converters,
  CASE WHEN follow_days IS NOT NULL THEN
    CASE WHEN coalesce(sz.t, 0) > 0 THEN coalesce(conv, 0) / sz.t * 100 ELSE 0.0 END END AS conversion_pct,
  CASE WHEN follow_days IS NOT NULL THEN CAST(coalesce(rev, 0) AS DECIMAL(38,2)) END AS revenue
FROM campaigns c LEFT JOIN sz USING (campaign_id) LEFT JOIN cv USING (campaign_id)"""

RHYTHM_ANOMALIES_SQL = "WITH " + VALID_SALES + """,
g AS (SELECT customer_id, ts,
        (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY customer_id ORDER BY ts))) // 86400000000 AS gap
      FROM sales),
st AS (SELECT customer_id, count(*) AS n, avg(gap) AS mean_gap, stddev_samp(gap) AS std_gap, max(ts) AS last_ts
       FROM g GROUP BY 1),
lastgap AS (SELECT st.customer_id,
              CASE WHEN (SELECT count(*) FROM sales s WHERE s.customer_id = st.customer_id AND s.ts = st.last_ts) >= 2
                   THEN 0
                   ELSE (epoch_us(st.last_ts) - epoch_us((SELECT max(ts) FROM sales s
                          WHERE s.customer_id = st.customer_id AND s.ts < st.last_ts))) // 86400000000 END AS last_gap
            FROM st WHERE n >= 5)
SELECT customer_id, mean_gap, std_gap, mean_gap + 2.5 * std_gap AS threshold, CAST(last_gap AS BIGINT) AS last_gap,
  last_ts, CAST((epoch_us((SELECT max(ts) FROM sales)) - epoch_us(last_ts)) // 86400000000 AS BIGINT) AS days_since
FROM st JOIN lastgap USING (customer_id)
WHERE last_gap > mean_gap + 2.5 * std_gap AND mean_gap + 2.5 * std_gap > 0"""

EXPLAIN_ANOMALIES_SQL = "WITH " + PROFILES + """,
r AS (SELECT *, row_number() OVER (ORDER BY monetary DESC, customer_id) AS rk, count(*) OVER () AS n FROM profiles),
f AS (SELECT *, rk <= ceil(n * 0.05) AS is_anomaly FROM r),
md AS (SELECT median(CAST(recency AS DOUBLE)) AS mr, median(CAST(frequency AS DOUBLE)) AS mf,
              median(CAST(monetary AS DOUBLE)) AS mm FROM f WHERE NOT is_anomaly),
x AS (SELECT customer_id, concat_ws(', ',
        CASE WHEN CAST(monetary AS DOUBLE) > 5 * mm THEN 'Very High Spend' END,
        CASE WHEN frequency > 5 * mf THEN 'Very Frequent' END,
        CASE WHEN recency > 3 * mr AND CAST(monetary AS DOUBLE) > mm THEN 'Lapsing Valuable'
             WHEN recency > 4 * mr THEN 'Long Inactive' END,
        CASE WHEN frequency = 1 AND CAST(monetary AS DOUBLE) > 5 * mm THEN 'Whale' END) AS reasons
      FROM f, md WHERE is_anomaly AND mr IS NOT NULL)
SELECT customer_id, CASE WHEN reasons = '' THEN 'General Outlier' ELSE reasons END AS reasons FROM x"""

_SEGMENT_CLUSTERS = PROFILES + """,
c AS (SELECT CASE segment WHEN 'Champions' THEN 0 WHEN 'Potential Champions' THEN 1 WHEN 'Loyal' THEN 2
                          WHEN 'At Risk' THEN 3 ELSE 4 END AS cluster, * FROM profiles)"""

LABEL_CLUSTERS_RFM_SQL = "WITH " + _SEGMENT_CLUSTERS + """,
o AS (SELECT avg(CAST(recency AS DOUBLE)) AS o_r, avg(CAST(frequency AS DOUBLE)) AS o_f,
             avg(CAST(monetary AS DOUBLE)) AS o_m FROM profiles),
m AS (SELECT cluster, avg(CAST(recency AS DOUBLE)) AS recency, avg(CAST(frequency AS DOUBLE)) AS frequency,
             avg(CAST(monetary AS DOUBLE)) AS monetary FROM c GROUP BY 1),
x AS (SELECT m.*, concat_ws(' & ',
        CASE WHEN recency < 0.75 * o_r THEN 'Active' WHEN recency > 1.5 * o_r THEN 'Dormant' END,
        CASE WHEN frequency > 1.5 * o_f THEN 'Frequent' WHEN frequency < 0.75 * o_f THEN 'Infrequent' END,
        CASE WHEN monetary > 1.5 * o_m THEN 'High Spender' WHEN monetary < 0.75 * o_m THEN 'Low Spender' END) AS tags
      FROM m, o)
SELECT CAST(cluster AS INTEGER) AS cluster, recency, frequency, monetary,
  CASE WHEN tags = '' THEN 'Average Profile - Cluster ' || cluster ELSE tags END AS label FROM x"""

LABEL_CLUSTERS_SQL = "WITH " + _SEGMENT_CLUSTERS + """,
o AS (SELECT avg(CAST(recency AS DOUBLE)) AS o_r, avg(CAST(frequency AS DOUBLE)) AS o_f,
             avg(CAST(monetary AS DOUBLE)) AS o_m, avg(clv) AS o_c, avg(CAST(churned AS DOUBLE)) AS o_h,
             avg(CAST(mps AS DOUBLE)) AS o_p FROM profiles),
m AS (SELECT cluster, avg(CAST(recency AS DOUBLE)) AS r, avg(CAST(frequency AS DOUBLE)) AS f,
             avg(CAST(monetary AS DOUBLE)) AS mo, avg(clv) AS cl, avg(CAST(churned AS DOUBLE)) AS h,
             avg(CAST(mps AS DOUBLE)) AS p FROM c GROUP BY 1),
x AS (SELECT cluster, concat_ws(' & ',
        CASE WHEN r < 0.75 * o_r THEN 'Active' WHEN r > 1.25 * o_r THEN 'Dormant' END,
        CASE WHEN f > 1.25 * o_f THEN 'Frequent' WHEN f < 0.75 * o_f THEN 'Infrequent' END,
        CASE WHEN mo > 1.25 * o_m THEN 'High Spender' WHEN mo < 0.75 * o_m THEN 'Low Spender' END,
        CASE WHEN cl > 1.25 * o_c THEN 'High Value' WHEN cl < 0.75 * o_c THEN 'Low Value' END,
        CASE WHEN h < 0.75 * o_h THEN 'Loyal' WHEN h > 1.25 * o_h THEN 'High Risk' END,
        CASE WHEN p > 1.25 * o_p THEN 'High Performing' WHEN p < 0.75 * o_p THEN 'Low Performing' END) AS tags
      FROM m, o)
SELECT CAST(cluster AS INTEGER) AS cluster,
  CASE WHEN tags = '' THEN 'Average Profile - Cluster ' || cluster ELSE tags END AS label FROM x"""

SEGMENT_JOURNEY_SQL = "WITH " + PROFILES + """,
periods AS (SELECT DISTINCT CAST(date_trunc('quarter', ts) AS DATE) AS period FROM sales),
snap AS (SELECT p.period, s.customer_id, max(s.ts) AS last_ts, count(*) AS frequency,
           CAST(sum(s.revenue) AS DECIMAL(38,2)) AS monetary
         FROM periods p JOIN sales s ON s.ts <= CAST(p.period AS TIMESTAMP) GROUP BY 1, 2),
anch AS (SELECT period, max(last_ts) + INTERVAL 1 DAY AS a, count(*) AS n FROM snap GROUP BY 1),
m AS (SELECT snap.*, n, (epoch_us(a) - epoch_us(last_ts)) // 86400000000 AS recency
      FROM snap JOIN anch USING (period)),
rk AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY recency, customer_id) AS rr,
         row_number() OVER (PARTITION BY period ORDER BY frequency, customer_id) AS fr,
         row_number() OVER (PARTITION BY period ORDER BY monetary, customer_id) AS mr FROM m),
sc AS (SELECT period, customer_id,
         CASE WHEN n < 5 THEN 0 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS r_score,
         CASE WHEN n < 5 THEN 0 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS f_score,
         CASE WHEN n < 5 THEN 0 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS m_score FROM rk),
j AS (SELECT period, customer_id, CAST(4 * r_score + 8 * f_score + 8 * m_score AS INTEGER) AS mps FROM sc)
SELECT j.period, j.customer_id, j.mps,
  CASE WHEN j.mps >= 90 THEN 'Champions' WHEN j.mps >= 80 THEN 'Potential Champions'
       WHEN j.mps >= 60 THEN 'Loyal' WHEN j.mps >= 40 THEN 'At Risk' ELSE 'Lost' END AS segment, p.clv
FROM j JOIN profiles p USING (customer_id)"""
