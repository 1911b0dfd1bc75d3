"""Named queries over a folder of Parquet tables.

Each function takes a Spark session and the folder that holds the tables
(`purchases.parquet`, `purchase_lines.parquet`, `pair_counts_prior.parquet`,
`lineitem.parquet`, `products.parquet`) and returns a DataFrame without running it.  Where the
result can be stated in SQL, a reference query named `<NAME>_SQL` sits next
to the function; the tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.operators import baskets as B
from basketpairs.operators import catalogue, daily, itemsets, measures, quality, sampling, sequences, significance, sketches
from basketpairs.operators.pairs import co_purchase_counts, product_pairs, symmetric_counts
from basketpairs.plans.pair_table import PairCountTable, pair_count_changes
from basketpairs.sinks.lines import (
    format_pair_lines,
    gather_single_partition,
    write_lines,
    write_pair_counts_parallel,
)
from basketpairs.sources.tables import lineitem_purchases, purchases_from
from basketpairs.workspace import new_work_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "purchases")


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases without null ids."""
    return purchases_from(raw_purchases(spark, tables_dir))


def timed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases without null ids, with their times."""
    return raw_purchases(spark, tables_dir).where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def prior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "pair_counts_prior")


# Shared SQL: distinct items and pair counts over the purchase log.
PAIR_COUNTS_CTE = """
WITH items AS (
  SELECT DISTINCT order_id, product_id FROM purchases
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (
  SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS co_purchase_count
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2),
n AS (SELECT product_id, count(*) AS orders FROM items GROUP BY 1)
"""

# ---------------------------------------------------------------- pair counts

CO_PURCHASE_COUNTS_SQL = PAIR_COUNTS_CTE + "SELECT product1_id, product2_id, co_purchase_count FROM counts"


def co_purchase_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product pair bought together, the number of orders holding both."""
    return co_purchase_counts(purchases(spark, tables_dir))


CO_PURCHASE_COUNTS_LINEITEM_SQL = """
WITH items AS (SELECT DISTINCT l_orderkey AS order_id, l_partkey AS product_id FROM lineitem
               WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL)
SELECT a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS co_purchase_count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
"""


def co_purchase_counts_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair count on the order-line table: orders are order keys, products part keys."""
    return co_purchase_counts(lineitem_purchases(table(spark, tables_dir, "lineitem")))


PARTITION_BY_ORDER_SQL = """
SELECT order_id, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_partitions FROM purchases
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id
"""


def partition_by_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: its rows after hash-partitioning by order into 48 partitions, and how many partitions hold them."""
    parted = B.partition_by_order(purchases(spark, tables_dir), B.DEFAULT_ORDER_PARTITIONS)
    tagged = parted.withColumn("pid", F.spark_partition_id())
    return tagged.groupBy("order_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("pid").alias("n_partitions")
    )


ORDER_BASKETS_SQL = """
SELECT order_id, list(product_id ORDER BY product_id) AS products FROM purchases
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id
"""


def order_baskets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's products, repeats kept, ascending."""
    return B.order_baskets(purchases(spark, tables_dir))


BASKET_DISTINCT_SQL = PAIR_COUNTS_CTE + "SELECT order_id, product_id FROM items"


def basket_distinct_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's distinct products."""
    return B.basket_distinct(purchases(spark, tables_dir))


BASKET_SORTED_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY product_id) - 1 AS INTEGER) AS pos,
       product_id FROM items"""
)


def basket_sorted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's distinct products with their 0-based place in ascending order."""
    return B.basket_sorted(purchases(spark, tables_dir))


PRODUCT_PAIRS_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT a.order_id, a.product_id AS product1_id, b.product_id AS product2_id
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id"""
)


def product_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order and unordered pair of its distinct products."""
    return product_pairs(purchases(spark, tables_dir))


FORMAT_PAIR_LINES_SQL = (
    PAIR_COUNTS_CTE + "SELECT concat_ws(',', product1_id, product2_id, co_purchase_count) AS line FROM counts"
)


def format_pair_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair counts as output lines `p1,p2,count`."""
    return format_pair_lines(co_purchase_counts(purchases(spark, tables_dir)))


GATHER_SINGLE_PARTITION_SQL = (
    PAIR_COUNTS_CTE
    + "SELECT concat_ws(',', product1_id, product2_id, co_purchase_count) AS line, 0 AS partition_id FROM counts"
)


def gather_single_partition_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output lines after moving them into one partition, with the partition each sits in."""
    lines = format_pair_lines(co_purchase_counts(purchases(spark, tables_dir)))
    return gather_single_partition(lines).select("line", F.spark_partition_id().alias("partition_id"))


WRITE_PAIR_COUNTS_SQL = FORMAT_PAIR_LINES_SQL


def write_pair_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gathered output lines to a new folder and read the folder back as text."""
    path = new_work_folder(spark, "pair-lines")
    lines = format_pair_lines(co_purchase_counts(purchases(spark, tables_dir)))
    write_lines(gather_single_partition(lines), path)
    return spark.read.schema("value STRING").text(path).select(F.col("value").alias("line"))


WRITE_PAIR_COUNTS_PARALLEL_SQL = CO_PURCHASE_COUNTS_SQL


def write_pair_counts_parallel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counts as many part files in parallel and parse them back."""
    path = new_work_folder(spark, "pair-lines-parallel")
    write_pair_counts_parallel(co_purchase_counts(purchases(spark, tables_dir)), path)
    parts = F.split(F.col("value"), ",")
    return spark.read.schema("value STRING").text(path).select(
        parts[0].cast("long").alias("product1_id"),
        parts[1].cast("long").alias("product2_id"),
        parts[2].cast("long").alias("co_purchase_count"),
    )


CO_PURCHASE_TABLE_JOB_SQL = CO_PURCHASE_COUNTS_SQL


# ---------------------------------------------------------------- merges and changes

INCREMENTAL_MERGE_PAIR_COUNTS_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT product1_id, product2_id,
       CAST(coalesce(p.co_purchase_count, 0) + coalesce(c.co_purchase_count, 0) AS BIGINT) AS co_purchase_count
FROM pair_counts_prior p FULL OUTER JOIN counts c USING (product1_id, product2_id)"""
)


def incremental_merge_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the earlier run's counts, merge this quarter's into them (twice: the replay is a no-op)."""
    stored = PairCountTable(spark, new_work_folder(spark, "stored-pair-counts"))
    stored.create(prior_counts(spark, tables_dir), batch_id="prior")
    batch = co_purchase_counts(purchases(spark, tables_dir))
    stored.merge(batch, batch_id="purchases")
    stored.merge(batch, batch_id="purchases")
    return stored.read()


PAIR_COUNT_CHANGES_SQL = (
    PAIR_COUNTS_CTE
    + """, j AS (
  SELECT product1_id, product2_id, CAST(coalesce(p.co_purchase_count, 0) AS BIGINT) AS prior_count,
         CAST(coalesce(c.co_purchase_count, 0) AS BIGINT) AS current_count
  FROM pair_counts_prior p FULL OUTER JOIN counts c USING (product1_id, product2_id))
SELECT product1_id, product2_id, prior_count, current_count, current_count - prior_count AS change,
  CASE WHEN prior_count = 0 THEN 'new' WHEN current_count = 0 THEN 'gone'
       WHEN current_count > prior_count THEN 'up' WHEN current_count < prior_count THEN 'down'
       ELSE 'same' END AS status
FROM j"""
)


def pair_count_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This quarter's pair counts against the earlier run's, pair by pair."""
    return pair_count_changes(prior_counts(spark, tables_dir), co_purchase_counts(purchases(spark, tables_dir)))


# ---------------------------------------------------------------- measures

PRODUCT_ORDER_COUNTS_SQL = """
SELECT product_id, count(DISTINCT order_id) AS order_count, count(*) AS row_count FROM purchases
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id
"""


def product_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: distinct orders and purchase rows."""
    return measures.product_order_counts(purchases(spark, tables_dir))


PAIR_COUNT_HISTOGRAM_SQL = PAIR_COUNTS_CTE + "SELECT co_purchase_count, count(*) AS pairs FROM counts GROUP BY 1"


def pair_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs have each count."""
    return measures.pair_count_histogram(co_purchase_counts(purchases(spark, tables_dir)))


CO_PURCHASE_SUMMARY_SQL = (
    PAIR_COUNTS_CTE
    + """, k AS (SELECT order_id, count(*) AS k FROM items GROUP BY 1)
SELECT
  (SELECT count(*) FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL) AS purchase_rows,
  (SELECT count(*) FROM purchases WHERE order_id IS NULL OR product_id IS NULL) AS dropped_rows,
  (SELECT count(*) FROM k) AS orders,
  (SELECT count(DISTINCT product_id) FROM items) AS products,
  (SELECT count(*) FROM items) AS items,
  (SELECT count(*) FROM k WHERE k = 1) AS single_product_orders,
  (SELECT CAST(coalesce(max(k), 0) AS BIGINT) FROM k) AS widest_basket,
  (SELECT CAST(coalesce(sum(k * (k - 1) / 2), 0) AS BIGINT) FROM k) AS pair_occurrences,
  (SELECT count(*) FROM counts) AS distinct_pairs,
  (SELECT CAST(coalesce(max(co_purchase_count), 0) AS BIGINT) FROM counts) AS max_pair_count"""
)


def co_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of totals describing a pair-count run."""
    return measures.co_purchase_summary(raw_purchases(spark, tables_dir))


FREQUENT_PAIRS_MIN_COUNT_SQL = PAIR_COUNTS_CTE + "SELECT * FROM counts WHERE co_purchase_count >= 3"


def frequent_pairs_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs bought together in at least three orders."""
    return measures.frequent_pairs(co_purchase_counts(purchases(spark, tables_dir)), 3)


PAIR_ASSOCIATION_MEASURES_SQL = (
    PAIR_COUNTS_CTE
    + """, total AS (SELECT count(DISTINCT order_id) AS n_orders FROM items)
SELECT c.product1_id, c.product2_id, c.co_purchase_count,
  c.co_purchase_count / total.n_orders::DOUBLE AS support,
  c.co_purchase_count / n1.orders::DOUBLE AS confidence_1_to_2,
  c.co_purchase_count / n2.orders::DOUBLE AS confidence_2_to_1,
  c.co_purchase_count * total.n_orders::DOUBLE / (n1.orders::DOUBLE * n2.orders) AS lift
FROM counts c JOIN n n1 ON n1.product_id = c.product1_id JOIN n n2 ON n2.product_id = c.product2_id, total"""
)


def pair_association_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence both ways and lift for every pair."""
    return measures.pair_association_measures(purchases(spark, tables_dir))


def significant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs in more orders than independent buying explains, with 5% false discoveries."""
    return significance.significant_pairs(purchases(spark, tables_dir))


JACCARD_SIMILARITY_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT c.product1_id, c.product2_id, c.co_purchase_count,
  c.co_purchase_count::DOUBLE / (n1.orders + n2.orders - c.co_purchase_count) AS jaccard
FROM counts c JOIN n n1 ON n1.product_id = c.product1_id JOIN n n2 ON n2.product_id = c.product2_id"""
)


def jaccard_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard similarity of the order sets of every two products bought together."""
    return measures.jaccard_similarity(purchases(spark, tables_dir))


COSINE_SIMILARITY_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT c.product1_id, c.product2_id, c.co_purchase_count,
  c.co_purchase_count::DOUBLE / sqrt(n1.orders::DOUBLE * n2.orders) AS cosine
FROM counts c JOIN n n1 ON n1.product_id = c.product1_id JOIN n n2 ON n2.product_id = c.product2_id"""
)


def cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of the 0/1 order vectors of every two products bought together."""
    return measures.cosine_similarity(purchases(spark, tables_dir))


SYMMETRIC_PAIR_COUNTS_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT product1_id AS product_id, product2_id AS partner_id, co_purchase_count FROM counts
UNION ALL SELECT product2_id, product1_id, co_purchase_count FROM counts"""
)


def symmetric_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts in both orientations."""
    return symmetric_counts(co_purchase_counts(purchases(spark, tables_dir)))


COOCCURRENCE_MATRIX_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT product1_id AS row_product, product2_id AS col_product, co_purchase_count AS orders FROM counts
UNION ALL SELECT product2_id, product1_id, co_purchase_count FROM counts
UNION ALL SELECT product_id, product_id, orders FROM n"""
)


def cooccurrence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nonzero entries of the product-by-product co-occurrence matrix, diagonal included."""
    return measures.cooccurrence_matrix(purchases(spark, tables_dir))


PRODUCT_DEGREE_SQL = (
    PAIR_COUNTS_CTE
    + """, s AS (SELECT product1_id AS p, co_purchase_count AS c FROM counts
           UNION ALL SELECT product2_id, co_purchase_count FROM counts)
SELECT p AS product_id, count(*) AS partners, CAST(sum(c) AS BIGINT) AS weighted_degree FROM s GROUP BY 1"""
)


def product_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: partners and the sum of its pair counts."""
    return measures.product_degree(co_purchase_counts(purchases(spark, tables_dir)))


BASKET_SIZE_HISTOGRAM_SQL = (
    PAIR_COUNTS_CTE
    + """, k AS (SELECT order_id, count(*) AS k FROM items GROUP BY 1)
SELECT k AS basket_size, count(*) AS orders, CAST(count(*) * (k * (k - 1) / 2) AS BIGINT) AS pair_occurrences
FROM k GROUP BY k"""
)


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per basket size and the pair occurrences each size yields."""
    return measures.basket_size_histogram(purchases(spark, tables_dir))


BASKET_FREQUENCY_SQL = (
    PAIR_COUNTS_CTE
    + """, b AS (SELECT order_id, string_agg(CAST(product_id AS VARCHAR), ',' ORDER BY product_id) AS basket,
                  CAST(count(*) AS INTEGER) AS basket_size FROM items GROUP BY 1)
SELECT basket, basket_size, count(*) AS orders FROM b GROUP BY 1, 2"""
)


def basket_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders share exactly the same set of distinct products."""
    return measures.basket_frequency(purchases(spark, tables_dir))


BASKET_WIDTH_OUTLIERS_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT order_id, count(*) AS distinct_products, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS pair_count
FROM items GROUP BY 1 HAVING count(*) >= 100"""
)


def basket_width_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with at least 100 distinct products and the pairs each yields."""
    return measures.basket_width_outliers(purchases(spark, tables_dir), 100)


# ---------------------------------------------------------------- rankings

TOP_K_PARTNERS_SQL = (
    PAIR_COUNTS_CTE
    + """, s AS (SELECT product1_id AS product_id, product2_id AS partner_id, co_purchase_count FROM counts
           UNION ALL SELECT product2_id, product1_id, co_purchase_count FROM counts),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id
                 ORDER BY co_purchase_count DESC, partner_id) AS INTEGER) AS rank FROM s)
SELECT product_id, rank, partner_id, co_purchase_count FROM r WHERE rank <= 10"""
)


TOP_PAIRS_GLOBAL_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY co_purchase_count DESC, product1_id, product2_id) AS INTEGER) AS rank,
       product1_id, product2_id, co_purchase_count
FROM counts ORDER BY co_purchase_count DESC, product1_id, product2_id LIMIT 100"""
)


TOP_PRODUCTS_SQL = """
WITH kept AS (SELECT * FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(DISTINCT order_id) AS order_count,
             count(*)::DOUBLE / (SELECT count(*) FROM kept) AS row_share FROM kept GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, product_id) AS INTEGER) AS rank,
       product_id, order_count, row_share
FROM s ORDER BY order_count DESC, product_id LIMIT 20
"""


PRODUCT_PARTNER_LISTS_SQL = (
    PAIR_COUNTS_CTE
    + """, s AS (SELECT product1_id AS product_id, product2_id AS partner_id, co_purchase_count FROM counts
           UNION ALL SELECT product2_id, product1_id, co_purchase_count FROM counts)
SELECT product_id, list(partner_id ORDER BY co_purchase_count DESC, partner_id) AS partners,
       list(co_purchase_count ORDER BY co_purchase_count DESC, partner_id) AS counts
FROM s GROUP BY 1"""
)


# ---------------------------------------------------------------- data quality

PURCHASES_QUALITY_REPORT_SQL = """
SELECT
  (SELECT count(*) FROM purchases) AS rows,
  (SELECT count(*) FROM purchases WHERE order_id IS NULL) AS null_order_rows,
  (SELECT count(*) FROM purchases WHERE product_id IS NULL) AS null_product_rows,
  (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_rows,
  (SELECT count(*) FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
    - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id FROM purchases
                             WHERE order_id IS NOT NULL AND product_id IS NOT NULL)) AS readded_rows,
  (SELECT count(*) FROM purchases WHERE received_at > added_at + INTERVAL 48 HOUR) AS late_rows,
  (SELECT count(*) FROM purchases WHERE received_at < added_at) AS early_rows
"""


def purchases_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts for the purchase log."""
    return quality.purchases_quality_report(raw_purchases(spark, tables_dir))


REPEATED_PURCHASE_ROWS_SQL = """
SELECT order_id, product_id, added_at, received_at, count(*) AS copies FROM purchases
GROUP BY ALL HAVING count(*) > 1
"""


def repeated_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows delivered more than once, with their number of copies."""
    return quality.repeated_purchase_rows(raw_purchases(spark, tables_dir))


LATE_PURCHASE_ROWS_SQL = """
SELECT order_id, product_id, added_at, received_at,
       (epoch_us(received_at) - epoch_us(added_at)) / 3600000000.0 AS delay_hours
FROM purchases WHERE received_at > added_at + INTERVAL 48 HOUR
"""


def late_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase rows that reached the log more than 48 hours after they happened."""
    return quality.late_purchase_rows(raw_purchases(spark, tables_dir))


ORDER_TIME_SPANS_SQL = """
SELECT order_id, count(*) AS n_rows, count(DISTINCT product_id) AS distinct_products,
       min(added_at) AS first_added_at, max(added_at) AS last_added_at, max(received_at) AS last_received_at
FROM purchases WHERE order_id IS NOT NULL GROUP BY 1
"""


def order_time_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: rows, distinct products, and how long its rows took to happen and to arrive."""
    return quality.order_time_spans(raw_purchases(spark, tables_dir))


# ---------------------------------------------------------------- by day

DAILY_PAIR_COUNTS_SQL = """
WITH kept AS (SELECT * FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
days AS (SELECT order_id, CAST(timezone('UTC', min(added_at)) AS DATE) AS order_date FROM kept GROUP BY 1),
items AS (SELECT DISTINCT order_id, product_id FROM kept)
SELECT d.order_date, a.product_id AS product1_id, b.product_id AS product2_id, count(*) AS co_purchase_count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN days d ON d.order_id = a.order_id GROUP BY 1, 2, 3
"""


def daily_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts per UTC day of the order."""
    return daily.daily_pair_counts(timed_purchases(spark, tables_dir))


PRODUCT_DAILY_ORDERS_SQL = """
SELECT product_id, CAST(timezone('UTC', added_at) AS DATE) AS added_date, count(DISTINCT order_id) AS orders
FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""


def product_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and UTC day, the orders that added it that day."""
    return daily.product_daily_orders(timed_purchases(spark, tables_dir))


# ---------------------------------------------------------------- text lines from the line table

LINE_RULE_SQL = """
WITH visible AS (
  SELECT src_file, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM purchase_lines
  WHERE NOT (regexp_extract(src_file, '([^/]*)$', 1) LIKE '\\_%' ESCAPE '\\'
             OR regexp_extract(src_file, '([^/]*)$', 1) LIKE '.%')),
checked AS (
  SELECT *, regexp_full_match(line, '[+-]?[0-9]+,[+-]?[0-9]+') AS shape,
         TRY_CAST(split_part(line, ',', 1) AS INTEGER) AS o, TRY_CAST(split_part(line, ',', 2) AS INTEGER) AS p
  FROM visible),
verdict AS (SELECT *, coalesce(shape AND o IS NOT NULL AND p IS NOT NULL, false) AS ok FROM checked)
"""

VALIDATE_ORDER_LINES_SQL = (
    LINE_RULE_SQL
    + """SELECT src_file, line_no, ok AS is_valid, CASE WHEN ok THEN o END AS order_id,
       CASE WHEN ok THEN p END AS product_id FROM verdict"""
)


QUARANTINE_ORDER_LINES_SQL = (
    LINE_RULE_SQL
    + """SELECT src_file, line_no, line,
  CASE WHEN line = '' THEN 'blank'
       WHEN length(line) - length(replace(line, ',', '')) <> 1 THEN 'field_count'
       WHEN NOT regexp_full_match(split_part(line, ',', 1), '[+-]?[0-9]+')
         OR NOT regexp_full_match(split_part(line, ',', 2), '[+-]?[0-9]+') THEN 'not_integer'
       ELSE 'out_of_range' END AS reason
FROM verdict WHERE NOT ok"""
)


ORDERS_SPLIT_ACROSS_FILES_SQL = (
    LINE_RULE_SQL
    + """SELECT o AS order_id, count(DISTINCT src_file) AS files, count(*) AS lines
FROM verdict WHERE ok GROUP BY 1 HAVING count(DISTINCT src_file) >= 2"""
)


# ---------------------------------------------------------------- estimates and samples


def approx_orders_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, a HyperLogLog++ estimate of its distinct orders."""
    return sketches.approx_orders_per_product(purchases(spark, tables_dir))


def approx_daily_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, estimates of distinct orders and distinct products."""
    return sketches.approx_daily_distinct(timed_purchases(spark, tables_dir))


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of the distinct products per order."""
    return sketches.approx_basket_size_quantiles(purchases(spark, tables_dir))


def approx_pair_counts_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This quarter's counts for the earlier run's pairs, looked up in a count-min sketch."""
    pairs = prior_counts(spark, tables_dir).select("product1_id", "product2_id")
    return sketches.approx_pair_counts_sketch(purchases(spark, tables_dir), pairs)


APPROX_HEAVY_PAIRS_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT product1_id, product2_id, co_purchase_count AS estimated_count FROM counts
WHERE co_purchase_count >= 0.0005 * (SELECT count(DISTINCT order_id) FROM items)"""
)


def approx_heavy_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs held by at least 0.05% of orders, found through a count-min sketch."""
    return sketches.approx_heavy_pairs(purchases(spark, tables_dir))


def minhash_similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products with similar order sets, by MinHash and LSH banding."""
    return sketches.minhash_similar_products(purchases(spark, tables_dir))


def sample_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 10% sample of whole orders, every row of each chosen order."""
    return sampling.sample_orders(raw_purchases(spark, tables_dir))


def sampled_pair_counts_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts estimated from a 10% sample of whole orders, scaled by 10."""
    return sampling.sampled_pair_counts_estimate(purchases(spark, tables_dir))


# ---------------------------------------------------------------- larger sets

FREQUENT_TRIPLES_SQL = (
    PAIR_COUNTS_CTE
    + """SELECT a.product_id AS product1_id, b.product_id AS product2_id, c.product_id AS product3_id,
       count(*) AS co_purchase_count
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN items c ON c.order_id = a.order_id AND b.product_id < c.product_id
WHERE (a.product_id, b.product_id) IN (SELECT (product1_id, product2_id) FROM counts WHERE co_purchase_count >= 3)
GROUP BY 1, 2, 3 HAVING count(*) >= 3"""
)


def frequent_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of products bought together in at least three orders."""
    return itemsets.frequent_triples(purchases(spark, tables_dir), 3)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product sets held by at least 0.1% of orders (level-wise, as joins of frequent sets)."""
    return itemsets.frequent_itemsets(purchases(spark, tables_dir), 0.001)[0]


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules X -> y from the frequent sets, with confidence at least 0.1."""
    sets, total = itemsets.frequent_itemsets(purchases(spark, tables_dir), 0.001)
    return itemsets.association_rules(sets, total, 0.1)


# ---------------------------------------------------------------- graph


# ---------------------------------------------------------------- learned models

COMPLETION_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.UTC)


PAIR_COUNT_CHANGES_SUMMARY_SQL = (
    "WITH changes AS (" + PAIR_COUNT_CHANGES_SQL.strip() + """)
SELECT status, count(*) AS pairs, CAST(sum(change) AS BIGINT) AS total_change FROM changes GROUP BY status"""
)


def pair_count_changes_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change status (new, gone, up, down, same): how many pairs and their summed change."""
    changes = pair_count_changes_query(spark, tables_dir)
    return changes.groupBy("status").agg(F.count("*").alias("pairs"), F.sum("change").cast("long").alias("total_change"))


# ---------------------------------------------------------------- suggestions and the product catalogue

PRODUCT_PAIR_LIFT_TOP_K_SQL = (
    PAIR_COUNTS_CTE
    + """, sym AS (
  SELECT product1_id AS product_id, product2_id AS partner_id, co_purchase_count FROM counts WHERE co_purchase_count >= 3
  UNION ALL SELECT product2_id, product1_id, co_purchase_count FROM counts WHERE co_purchase_count >= 3),
lifts AS (
  SELECT s.*, co_purchase_count / q.orders AS part,
         co_purchase_count * (SELECT count(DISTINCT order_id) FROM items) / (p.orders * q.orders) AS lift
  FROM sym s JOIN n p ON p.product_id = s.product_id JOIN n q ON q.product_id = partner_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY part DESC, partner_id) AS INTEGER) AS rank FROM lifts)
SELECT product_id, rank, partner_id, co_purchase_count, lift FROM ranked WHERE rank <= 10"""
)


NEXT_PRODUCT_ADDED_SQL = """
WITH firsts AS (
  SELECT order_id, product_id, min(added_at) AS t FROM purchases
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT product_id, lead(product_id) OVER (PARTITION BY order_id ORDER BY t, product_id) AS next_product_id FROM firsts)
SELECT product_id, next_product_id, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM steps WHERE next_product_id IS NOT NULL GROUP BY product_id, next_product_id
"""


def frequent_add_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of products that many orders add to the cart, and how often the last step follows."""
    return sequences.frequent_add_sequences(timed_purchases(spark, tables_dir))


SIMILAR_PAST_ORDERS_SQL = """
WITH kept AS (SELECT * FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
items AS (SELECT DISTINCT order_id, product_id FROM kept),
orders AS (SELECT order_id, min(added_at) AS t, count(DISTINCT product_id) AS n FROM kept GROUP BY 1),
both_held AS (
  SELECT a.order_id AS x, b.order_id AS y, count(*) AS shared
  FROM items a JOIN items b ON a.product_id = b.product_id AND a.order_id <> b.order_id GROUP BY 1, 2 HAVING count(*) >= 4)
SELECT x AS order_id, y AS similar_order_id, shared AS shared_products, shared / (p.n + q.n - shared) AS jaccard,
       date_diff('microsecond', q.t, p.t) / 3600000000 AS hours_apart
FROM both_held JOIN orders p ON p.order_id = x JOIN orders q ON q.order_id = y
WHERE (q.t < p.t OR q.t = p.t AND y < x) AND 5 * shared >= 3 * (p.n + q.n - shared)
QUALIFY row_number() OVER (PARTITION BY x ORDER BY shared / (p.n + q.n - shared) DESC, q.t DESC, y DESC) = 1
"""


CATEGORY_ASSOCIATION_RULES_SQL = """
WITH kept AS (SELECT * FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
held AS (SELECT DISTINCT order_id, category FROM kept JOIN products USING (product_id) WHERE category IS NOT NULL),
n AS (SELECT category, count(*) AS orders FROM held GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS orders FROM kept),
both_held AS (
  SELECT a.category AS antecedent, b.category AS consequent, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category <> b.category GROUP BY 1, 2)
SELECT antecedent, consequent, r.orders, r.orders / total.orders AS support, r.orders / x.orders AS confidence,
       r.orders * total.orders / (x.orders * y.orders) AS lift
FROM both_held r JOIN n x ON x.category = antecedent JOIN n y ON y.category = consequent, total
"""


def category_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much likelier orders holding one product category are to hold another."""
    return catalogue.category_rules(purchases(spark, tables_dir), table(spark, tables_dir, "products"))


ATTACHED_BASKET_VALUE_SQL = """
WITH priced AS (
  SELECT DISTINCT order_id, product_id, coalesce(price_cents, 0) AS cents FROM purchases LEFT JOIN products USING (product_id)
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
others AS (SELECT product_id, sum(cents) OVER (PARTITION BY order_id) - cents AS cents FROM priced)
SELECT product_id, count(*) AS orders, CAST(sum(cents) AS BIGINT) AS attached_cents, sum(cents) / count(*) AS mean_attached_cents
FROM others GROUP BY product_id
"""


def attached_basket_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the value of everything else in the orders that hold it."""
    return catalogue.attached_value(purchases(spark, tables_dir), table(spark, tables_dir, "products"))


RECOMMENDATION_TABLE_JOB_SQL = """
WITH items AS (
  SELECT DISTINCT order_id, product_id FROM purchases SEMI JOIN products USING (product_id) WHERE order_id IS NOT NULL),
together AS (
  SELECT a.product_id, b.product_id AS recommended_id, 'together' AS source, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 3),
entries AS (
  SELECT * FROM together
  UNION ALL
  SELECT p.product_id, q.product_id, 'category', s.orders
  FROM products p JOIN products q ON p.category = q.category AND p.product_id <> q.product_id
  JOIN (SELECT product_id, count(*) AS orders FROM items GROUP BY 1) s ON s.product_id = q.product_id
  WHERE NOT EXISTS (SELECT 1 FROM together t WHERE t.product_id = p.product_id AND t.recommended_id = q.product_id)),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY source DESC, orders DESC, recommended_id) AS INTEGER) AS rank
  FROM entries)
SELECT product_id, rank, recommended_id, source, orders FROM ranked WHERE rank <= 10
"""


SUBSTITUTE_TABLE_SQL = (
    PAIR_COUNTS_CTE
    + """, above AS (
  SELECT c.product1_id AS a, c.product2_id AS b FROM counts c JOIN n x ON x.product_id = c.product1_id JOIN n y ON y.product_id = c.product2_id
  WHERE co_purchase_count >= 3 AND co_purchase_count * (SELECT count(DISTINCT order_id) FROM items) > x.orders * y.orders),
companions AS (SELECT a AS p, b AS c FROM above UNION ALL SELECT b, a FROM above),
sizes AS (SELECT p, count(*) AS size FROM companions GROUP BY 1),
shared AS (
  SELECT x.p, y.p AS s, count(*) AS k FROM companions x JOIN companions y ON x.c = y.c AND x.p <> y.p
  JOIN products g ON g.product_id = x.p JOIN products h ON h.product_id = y.p AND g.category = h.category GROUP BY 1, 2),
rated AS (
  SELECT shared.*, k / (u.size + v.size - k) AS likeness FROM shared JOIN sizes u ON u.p = shared.p JOIN sizes v ON v.p = shared.s
  WHERE NOT EXISTS (SELECT 1 FROM companions WHERE companions.p = shared.p AND c = shared.s))
SELECT p AS product_id, CAST(row_number() OVER (PARTITION BY p ORDER BY likeness DESC, s) AS INTEGER) AS rank,
       s AS substitute_id, k AS shared_companions, likeness
FROM rated QUALIFY rank <= 10"""
)
