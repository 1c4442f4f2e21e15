"""Reference SQL (DuckDB dialect) for the set-similarity jobs in ``baskets.py``."""

from salescope.plans.customer_sql import PROFILES, VALID_SALES

CUSTOMER_PRODUCT_SETS_SQL = "WITH " + VALID_SALES + """
SELECT customer_id, list_sort(list(DISTINCT stock_code)) AS products,
  CAST(len(list(DISTINCT stock_code)) AS INTEGER) AS n_products
FROM sales GROUP BY 1"""

PRODUCT_JACCARD_SQL = "WITH " + VALID_SALES + """,
src AS (SELECT customer_id FROM sales GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1),
p AS (SELECT DISTINCT customer_id, stock_code FROM sales),
sz AS (SELECT customer_id, count(*) AS n FROM p GROUP BY 1),
sh AS (SELECT o.customer_id, count(*) AS shared FROM p o JOIN p s ON s.stock_code = o.stock_code
       WHERE s.customer_id = (SELECT customer_id FROM src) GROUP BY 1)
SELECT sz.customer_id AS other_id, coalesce(sh.shared, 0) AS shared,
  coalesce(sh.shared, 0) / (src_n.n + sz.n - coalesce(sh.shared, 0)) AS jaccard
FROM sz LEFT JOIN sh USING (customer_id),
  (SELECT n FROM sz WHERE customer_id = (SELECT customer_id FROM src)) src_n
WHERE sz.customer_id <> (SELECT customer_id FROM src)"""

SEGMENT_LOOKALIKES_SQL = "WITH " + PROFILES + """,
st AS (SELECT avg(CAST(recency AS DOUBLE)) AS mr, stddev_pop(CAST(recency AS DOUBLE)) AS sr,
              avg(CAST(frequency AS DOUBLE)) AS mf, stddev_pop(CAST(frequency AS DOUBLE)) AS sf,
              avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS sm FROM profiles),
z AS (SELECT p.*, CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0 END AS zr,
        CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0 END AS zf,
        CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm ELSE 0 END AS zm FROM profiles p, st),
c AS (SELECT segment AS target, avg(zr) AS cr, avg(zf) AS cf, avg(zm) AS cm FROM z GROUP BY 1),
s AS (SELECT c.target, z.*, CASE WHEN sqrt(zr*zr + zf*zf + zm*zm) = 0 OR sqrt(cr*cr + cf*cf + cm*cm) = 0 THEN 0.0
        ELSE (zr*cr + zf*cf + zm*cm) / (sqrt(zr*zr + zf*zf + zm*zm) * sqrt(cr*cr + cf*cf + cm*cm)) END AS similarity
      FROM z JOIN c ON z.segment <> c.target),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY similarity DESC, customer_id) AS rk FROM s)
SELECT target AS segment, CAST(rk AS INTEGER) AS rank, customer_id, similarity, segment AS customer_segment,
  recency, frequency, monetary FROM r WHERE rk <= 10"""

_ZSCORES = PROFILES + """,
st AS (SELECT avg(CAST(recency AS DOUBLE)) AS mr, stddev_pop(CAST(recency AS DOUBLE)) AS sr,
              avg(CAST(frequency AS DOUBLE)) AS mf, stddev_pop(CAST(frequency AS DOUBLE)) AS sf,
              avg(CAST(monetary AS DOUBLE)) AS mm, stddev_pop(CAST(monetary AS DOUBLE)) AS sm FROM profiles),
z AS (SELECT customer_id, CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0 END AS zr,
        CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0 END AS zf,
        CASE WHEN sm > 0 THEN (CAST(monetary AS DOUBLE) - mm) / sm ELSE 0 END AS zm FROM profiles, st),
zn AS (SELECT *, sqrt(zr*zr + zf*zf + zm*zm) AS nrm FROM z),
pairs AS (SELECT a.customer_id, b.customer_id AS neighbor_id,
            CASE WHEN a.nrm = 0 OR b.nrm = 0 THEN 0.0
                 ELSE (a.zr*b.zr + a.zf*b.zf + a.zm*b.zm) / (a.nrm * b.nrm) END AS cosine
          FROM zn a JOIN zn b ON a.customer_id <> b.customer_id),
nbr_ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(cosine, 12) DESC, neighbor_id) AS rk
           FROM pairs),
nb AS (SELECT customer_id, CAST(rk AS INTEGER) AS rank, neighbor_id, cosine FROM nbr_ranked WHERE rk <= 10)"""

PROFILE_SIMILARITY_SQL = "WITH " + _ZSCORES + "\nSELECT * FROM nb"

RECOMMEND_FROM_NEIGHBORS_SQL = "WITH " + _ZSCORES + """,
owned AS (SELECT DISTINCT customer_id, stock_code FROM sales),
nn AS (SELECT customer_id, count(*) AS n FROM nb GROUP BY 1),
c AS (SELECT nb.customer_id, o.stock_code, count(DISTINCT nb.neighbor_id) AS neighbors
      FROM nb JOIN owned o ON o.customer_id = nb.neighbor_id GROUP BY 1, 2),
f AS (SELECT c.* FROM c WHERE NOT EXISTS
        (SELECT 1 FROM owned o WHERE o.customer_id = c.customer_id AND o.stock_code = c.stock_code))
SELECT f.customer_id, stock_code, neighbors, neighbors / nn.n * 100 AS pct,
  CAST(row_number() OVER (PARTITION BY f.customer_id ORDER BY neighbors DESC, stock_code) AS INTEGER) AS rank
FROM f JOIN nn USING (customer_id)"""

PRODUCT_NEIGHBORS_JACCARD_SQL = "WITH " + VALID_SALES + """,
p AS (SELECT DISTINCT customer_id, stock_code FROM sales),
sz AS (SELECT customer_id, count(*) AS n FROM p GROUP BY 1),
sh AS (SELECT a.customer_id, b.customer_id AS other_id, count(*) AS shared
       FROM p a JOIN p b ON a.stock_code = b.stock_code AND a.customer_id <> b.customer_id GROUP BY 1, 2),
j AS (SELECT sh.*, shared / (sa.n + sb.n - shared) AS jaccard
      FROM sh JOIN sz sa ON sa.customer_id = sh.customer_id JOIN sz sb ON sb.customer_id = sh.other_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY jaccard DESC, shared DESC, other_id) AS rk FROM j)
SELECT customer_id, CAST(rk AS INTEGER) AS rank, other_id, shared, jaccard FROM r WHERE rk <= 10"""
