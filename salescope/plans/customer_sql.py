"""Reference SQL (DuckDB dialect) for the profile-run jobs in ``customer.py``.

Each constant is a complete query over the input tables registered as views
under their own names; the tests run it in DuckDB and compare it with the
Spark job. ``VALID_SALES`` and ``PROFILES`` are the shared CTE bodies.
"""

VALID_SALES = """
sales AS (
  SELECT *,
    CAST(quantity * unit_price AS DECIMAL(38,2)) AS revenue,
    CAST(CASE WHEN upper(trim(stock_code)) = 'SVC-FLAT' THEN 0.25 * (quantity * unit_price)
              ELSE quantity * unit_price - quantity * unit_cost END AS DECIMAL(38,4)) AS net_profit
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND ts IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND unit_cost > 0
)"""

METRICS = VALID_SALES + """,
anchor AS (SELECT max(ts) + INTERVAL 1 DAY AS a FROM sales),
metrics AS (
  SELECT customer_id,
    CAST((epoch_us((SELECT a FROM anchor)) - epoch_us(max(ts))) // 86400000000 AS BIGINT) AS recency,
    CAST(count(*) AS BIGINT) AS frequency,
    CAST(sum(revenue) AS DECIMAL(38,2)) AS monetary,
    CAST(sum(net_profit) AS DECIMAL(38,4)) AS total_profit
  FROM sales GROUP BY customer_id
)"""

SCORES = METRICS + """,
ranked AS (
  SELECT *, count(*) OVER () AS n,
    row_number() OVER (ORDER BY recency, customer_id) AS rr,
    row_number() OVER (ORDER BY frequency, customer_id) AS fr,
    row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM metrics
),
scores AS (
  SELECT customer_id, recency, frequency, monetary, total_profit,
    CAST(CASE WHEN n < 5 THEN 0 ELSE 6 - greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS r_score,
    CAST(CASE WHEN n < 5 THEN 0 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS f_score,
    CAST(CASE WHEN n < 5 THEN 0 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END AS INTEGER) AS m_score
  FROM ranked
),
scored AS (
  SELECT *, CAST(4 * r_score + 8 * f_score + 8 * m_score AS INTEGER) AS mps FROM scores
)"""

PROFILES = SCORES + """,
labelled AS (
  SELECT *,
    CASE WHEN mps >= 90 THEN 'Champions' WHEN mps >= 80 THEN 'Potential Champions'
         WHEN mps >= 60 THEN 'Loyal' WHEN mps >= 40 THEN 'At Risk' ELSE 'Lost' END AS segment,
    CAST(recency > 180 AS INTEGER) AS churned
  FROM scored
),
rate AS (SELECT CASE WHEN avg(churned) > 0 THEN avg(churned) ELSE 0.001 END AS r FROM labelled),
profiles AS (
  SELECT customer_id, recency, frequency, monetary, total_profit, r_score, f_score, m_score, mps,
    segment, churned,
    CAST(monetary AS DOUBLE) / CAST(frequency AS DOUBLE) AS avg_order_value,
    CAST(total_profit AS DOUBLE) / (SELECT r FROM rate) AS clv
  FROM labelled
)"""

CLEAN_SALES_SQL = "WITH " + VALID_SALES + "\nSELECT * FROM sales"

RFM_METRICS_SQL = "WITH " + METRICS + "\nSELECT * FROM metrics"

RFM_SCORES_SQL = "WITH " + SCORES + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, mps FROM scored"""

SEGMENT_CUSTOMERS_SQL = "WITH " + PROFILES + "\nSELECT customer_id, mps, segment FROM profiles"

CUSTOMER_PROFILES_SQL = "WITH " + PROFILES + "\nSELECT * FROM profiles"

CHURN_LABELS_SQL = "WITH " + METRICS + """
SELECT customer_id, recency, CAST(recency > 180 AS INTEGER) AS churned FROM metrics"""

LIFETIME_VALUE_SQL = "WITH " + PROFILES + """
SELECT customer_id, total_profit, avg_order_value, clv,
  CAST(row_number() OVER (ORDER BY clv DESC, customer_id) AS INTEGER) AS clv_rank
FROM profiles"""

SEGMENT_SUMMARY_SQL = "WITH " + PROFILES + """
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(total_profit) AS DECIMAL(38,4)) AS profit, sum(clv) AS clv,
  avg(CAST(mps AS DOUBLE)) AS avg_mps
FROM profiles GROUP BY segment"""

BENCHMARK_PROFILES_SQL = "WITH " + PROFILES + """
SELECT segment, count(*) AS customers, avg(CAST(recency AS DOUBLE)) AS recency,
  avg(CAST(frequency AS DOUBLE)) AS frequency, avg(CAST(monetary AS DOUBLE)) AS monetary,
  avg(CAST(r_score AS DOUBLE)) AS r_score, avg(CAST(f_score AS DOUBLE)) AS f_score,
  avg(CAST(m_score AS DOUBLE)) AS m_score, avg(CAST(mps AS DOUBLE)) AS mps, avg(clv) AS clv
FROM profiles GROUP BY ROLLUP (segment)"""

PORTFOLIO_KPIS_SQL = "WITH " + PROFILES + """
SELECT count(*) AS customers, CAST(sum(monetary) AS DECIMAL(38,2)) AS monetary,
  avg(clv) AS mean_clv, count(*) FILTER (WHERE segment = 'Champions') AS champions
FROM profiles"""

TOP_CUSTOMERS_SQL = "WITH " + PROFILES + """,
lists AS (
  SELECT 'recency' AS list, customer_id, CAST(recency AS DOUBLE) AS value,
    row_number() OVER (ORDER BY recency DESC, customer_id) AS position FROM profiles
  UNION ALL
  SELECT 'clv', customer_id, clv, row_number() OVER (ORDER BY clv DESC, customer_id) FROM profiles
  UNION ALL
  SELECT 'champions', customer_id, CAST(mps AS DOUBLE),
    row_number() OVER (ORDER BY mps DESC, customer_id) FROM profiles WHERE segment = 'Champions'
)
SELECT list, CAST(position AS INTEGER) AS position, customer_id, value FROM lists
WHERE (list = 'champions' AND position <= 3) OR (list <> 'champions' AND position <= 10)"""
