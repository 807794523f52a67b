"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant is one SELECT over the raw tables registered as views under
their own names (``raw_order_headers``, ``raw_order_lines``). The tests run
them in DuckDB over small tables and compare with the Spark jobs.

DuckDB divides decimals as doubles, so every rounded ratio here is computed
on integer cents with explicit half-away-from-zero rounding.
"""

from __future__ import annotations

_WORD = r"[\pL\p{Nd}]"


def title_sql(x: str) -> str:
    """Title case: trim spaces, capitalise each run of letters and digits."""
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all(trim({x}), '({_WORD}+|[^\\pL\\p{{Nd}}]+)'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^{_WORD}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) "
            f"ELSE r END), '') END)")


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR trim({x}) = '')"


def cents(x: str, scale: int = 2) -> str:
    """A decimal of the given scale as a HUGEINT count of its smallest unit."""
    return f"(({x}) * {10 ** scale})::HUGEINT"


def half_away(num: str, den: str, scale: int = 2, width: int = 20) -> str:
    """round(num / den, scale) half away from zero, as DECIMAL(width, scale).

    ``num`` and ``den`` are HUGEINT expressions; NULL when den is 0 or NULL.
    """
    p = 10 ** scale
    q = f"((2 * abs({num}) * {p} + abs({den})) // (2 * abs({den})))"
    unit = f"CAST('{1 / p:.{scale}f}' AS DECIMAL({scale + 1},{scale}))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST(CAST(sign({num}) * sign({den}) * {q} AS DECIMAL(30,0)) * {unit} AS DECIMAL({width},{scale})) END)")


def pct_sql(part: str, whole: str) -> str:
    """part / whole * 100 for two scale-2 decimals, 2 places."""
    return half_away(f"({cents(part)} * 100)", cents(whole))


def per_count_sql(money: str, count: str, width: int = 22) -> str:
    """A scale-2 decimal over a count, 2 places."""
    return half_away(cents(money), f"(({count})::HUGEINT * 100)", width=width)


LOAD_TIME = ("(SELECT max(loaded_date) FROM (SELECT loaded_date FROM raw_order_headers "
             "UNION ALL SELECT loaded_date FROM raw_order_lines))::TIMESTAMP")

_HEADER_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in
                          ["order_id", "order_date", "customer_name", "state", "city", "loaded_date"])
_DATE = ("(CASE WHEN regexp_full_match(trim(order_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
         "THEN CAST(try_strptime(trim(order_date), '%d-%m-%Y') AS DATE) END)")

# Cleaned orders: first raw row per normalised key, then validated.
CLEAN_ORDERS_CTE = f"""
_h AS (
  SELECT *, upper(trim(order_id)) AS _k FROM raw_order_headers WHERE order_id IS NOT NULL
), _hf AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _k ORDER BY {_HEADER_ORDER}) AS _rn FROM _h) WHERE _rn = 1
), cleaned_orders AS (
  SELECT _k AS order_id, {_DATE} AS order_date, {title_sql('customer_name')} AS customer_name,
         {title_sql('state')} AS state, {title_sql('city')} AS city, {LOAD_TIME} AS etl_loaded_at
  FROM _hf
  WHERE NOT ({blank_sql('order_id')} OR {blank_sql('order_date')} OR {blank_sql('customer_name')}
             OR {blank_sql('state')} OR {blank_sql('city')})
    AND {_DATE} IS NOT NULL
    AND length(_k) <= 20 AND length({title_sql('customer_name')}) <= 100
    AND length({title_sql('state')}) <= 100 AND length({title_sql('city')}) <= 100
)"""

_PLAIN = r"'-?[0-9]+(\.[0-9]+)?'"
_PAYMENT = ("(CASE upper(trim(payment_mode)) WHEN 'COD' THEN 'COD' WHEN 'EMI' THEN 'EMI' WHEN 'UPI' THEN 'UPI' "
            "WHEN 'CREDIT CARD' THEN 'Credit Card' WHEN 'DEBIT CARD' THEN 'Debit Card' "
            f"ELSE {title_sql('payment_mode')} END)")
_LINE_TEXT = "order_id, amount, profit, quantity, category, sub_category, payment_mode"

# Valid distinct lines (before the order check), then cleaned lines without ids.
VALID_LINES_CTE = f"""
_d AS (SELECT DISTINCT {_LINE_TEXT} FROM raw_order_lines),
_dv AS (
  SELECT * FROM _d
  WHERE NOT ({' OR '.join(blank_sql(c) for c in _LINE_TEXT.split(', '))})
    AND regexp_full_match(amount, {_PLAIN}) AND regexp_full_match(profit, {_PLAIN})
    AND regexp_full_match(quantity, '[0-9]+') AND TRY_CAST(quantity AS HUGEINT) BETWEEN 1 AND 2147483647
    AND TRY_CAST(amount AS DECIMAL(12,2)) IS NOT NULL AND TRY_CAST(profit AS DECIMAL(12,2)) IS NOT NULL
    AND length(upper(trim(order_id))) <= 20 AND length({title_sql('category')}) <= 50
    AND length({title_sql('sub_category')}) <= 50 AND length({_PAYMENT}) <= 30
), valid_lines AS (
  SELECT upper(trim(order_id)) AS order_id, CAST(amount AS DECIMAL(12,2)) AS amount,
         CAST(profit AS DECIMAL(12,2)) AS profit, CAST(quantity AS INTEGER) AS quantity,
         {title_sql('category')} AS category, {title_sql('sub_category')} AS sub_category,
         {_PAYMENT} AS payment_mode
  FROM _dv
)"""

CLEANED_CTES = f"""WITH {CLEAN_ORDERS_CTE},
{VALID_LINES_CTE},
details AS (SELECT * FROM valid_lines WHERE order_id IN (SELECT order_id FROM cleaned_orders)),
lines AS (SELECT d.*, o.order_date, o.customer_name, o.state, o.city
          FROM details d JOIN cleaned_orders o USING (order_id))
"""

CLEANED_ORDERS = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM cleaned_orders"

ORPHAN_LINES = f"""WITH {CLEAN_ORDERS_CTE},
{VALID_LINES_CTE}
SELECT * FROM valid_lines WHERE order_id NOT IN (SELECT order_id FROM cleaned_orders)"""

_TOTALS = ("sum(amount) AS total_sales, sum(profit) AS total_profit, "
           "CAST(sum(quantity) AS BIGINT) AS total_quantity")
_MARGIN = f"{pct_sql('total_profit', 'total_sales')} AS profit_margin_pct"

KPI_TOTALS = CLEANED_CTES + f"SELECT {_TOTALS}, count(DISTINCT order_id) AS total_orders FROM details"

AVG_ORDER_VALUE = CLEANED_CTES + f"""SELECT {per_count_sql('s', 'n')} AS avg_order_value
FROM (SELECT sum(amount) AS s, count(DISTINCT order_id) AS n FROM details)"""

OVERALL_PROFIT_MARGIN = CLEANED_CTES + f"""SELECT {pct_sql('p', 's')} AS overall_profit_margin_pct
FROM (SELECT sum(profit) AS p, sum(amount) AS s FROM details)"""

SALES_BY_STATE = CLEANED_CTES + f"""SELECT state, total_sales, total_profit, total_quantity, order_count, {_MARGIN}
FROM (SELECT state, {_TOTALS}, count(DISTINCT order_id) AS order_count FROM lines GROUP BY state)
ORDER BY total_sales DESC, state"""

SALES_BY_CATEGORY = CLEANED_CTES + f"""SELECT category, total_sales, total_profit, total_quantity, {_MARGIN},
  {pct_sql('total_sales', 'all_sales')} AS sales_share_pct
FROM (SELECT category, {_TOTALS}, sum(sum(amount)) OVER () AS all_sales FROM details GROUP BY category)
ORDER BY total_sales DESC, category"""

SALES_BY_SUBCATEGORY = CLEANED_CTES + f"""SELECT category, sub_category, total_sales, total_profit, total_quantity, {_MARGIN}
FROM (SELECT category, sub_category, {_TOTALS} FROM details GROUP BY category, sub_category)
ORDER BY total_sales DESC, category, sub_category"""

MONTHLY_SALES_TREND = CLEANED_CTES + f"""SELECT order_year, order_month, strftime(make_date(order_year, order_month, 1), '%B') AS month_name,
  strftime(make_date(order_year, order_month, 1), '%Y-%m') AS year_month, total_sales, total_profit, total_quantity,
  prev_month_sales, {pct_sql('total_sales - prev_month_sales', 'prev_month_sales')} AS mom_growth_pct
FROM (SELECT *, lag(total_sales) OVER (ORDER BY order_year, order_month) AS prev_month_sales
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
                   {_TOTALS} FROM lines GROUP BY 1, 2))
ORDER BY order_year, order_month"""

QUARTERLY_SALES = CLEANED_CTES + f"""SELECT order_year, order_quarter, 'Q' || order_quarter AS quarter_label, total_sales,
  total_profit, total_quantity, order_count
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
             {_TOTALS}, count(DISTINCT order_id) AS order_count FROM lines GROUP BY 1, 2)
ORDER BY order_year, order_quarter"""

_CUSTOMER_TOTALS = f"""SELECT customer_name, count(DISTINCT order_id) AS total_orders, {_TOTALS}
FROM lines GROUP BY customer_name"""

TOP_CUSTOMERS = CLEANED_CTES + f"""SELECT customer_name, total_orders, total_sales, total_profit, total_quantity, {_MARGIN},
  {per_count_sql('total_sales', 'total_orders')} AS avg_order_value, sales_rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM ({_CUSTOMER_TOTALS}))
ORDER BY total_sales DESC, customer_name LIMIT 10"""

SUBCATEGORY_REVENUE_RANK = CLEANED_CTES + f"""SELECT sub_category, category, total_sales, total_profit, total_quantity, {_MARGIN},
  CAST(dense_rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS revenue_rank
FROM (SELECT sub_category, category, {_TOTALS} FROM details GROUP BY sub_category, category)
ORDER BY total_sales DESC, sub_category, category"""

PROFIT_BY_CATEGORY = CLEANED_CTES + f"""SELECT category, total_sales, total_profit,
  CAST(total_sales - total_profit AS DECIMAL(22,2)) AS total_cost, {_MARGIN}, transaction_count
FROM (SELECT category, sum(amount) AS total_sales, sum(profit) AS total_profit, count(*) AS transaction_count
      FROM details GROUP BY category)
ORDER BY total_profit DESC, category"""

SALES_BY_PAYMENT_MODE = CLEANED_CTES + f"""SELECT payment_mode, transaction_count, total_sales,
  {pct_sql('total_sales', 'all_sales')} AS sales_share_pct, {_MARGIN}
FROM (SELECT payment_mode, count(*) AS transaction_count, sum(amount) AS total_sales, sum(profit) AS total_profit,
             sum(sum(amount)) OVER () AS all_sales FROM details GROUP BY payment_mode)
ORDER BY total_sales DESC, payment_mode"""

TOP_CITIES = CLEANED_CTES + f"""SELECT city, state, {_TOTALS}, count(DISTINCT order_id) AS order_count
FROM lines GROUP BY city, state ORDER BY total_sales DESC, city, state LIMIT 10"""

YEARLY_SALES = CLEANED_CTES + f"""SELECT CAST(year(order_date) AS INTEGER) AS order_year, {_TOTALS},
  count(DISTINCT order_id) AS order_count, count(DISTINCT customer_name) AS unique_customers
FROM lines GROUP BY 1 ORDER BY 1"""

PROFITABILITY_QUADRANTS = CLEANED_CTES + f"""SELECT sub_category, category, total_sales, total_profit, total_quantity, {_MARGIN},
  CASE WHEN total_profit > 0 AND total_sales >= 5000 THEN 'Star' WHEN total_profit > 0 THEN 'Question'
       WHEN total_sales >= 5000 THEN 'Dog' ELSE 'Problem' END AS bcg_quadrant
FROM (SELECT sub_category, category, {_TOTALS} FROM details GROUP BY sub_category, category)
ORDER BY total_profit DESC, sub_category, category"""

SALES_BY_REGION = CLEANED_CTES + """SELECT CASE
    WHEN state IN ('Uttar Pradesh', 'Delhi', 'Punjab', 'Rajasthan', 'Haryana') THEN 'North'
    WHEN state IN ('Maharashtra', 'Gujarat', 'Goa') THEN 'West'
    WHEN state IN ('Madhya Pradesh', 'Chhattisgarh') THEN 'Central'
    WHEN state IN ('Karnataka', 'Tamil Nadu', 'Andhra Pradesh', 'Telangana', 'Kerala') THEN 'South'
    WHEN state IN ('West Bengal', 'Odisha', 'Bihar') THEN 'East'
    ELSE 'Other' END AS region,
  state, sum(amount) AS total_sales, sum(profit) AS total_profit, count(DISTINCT order_id) AS order_count
FROM lines GROUP BY state ORDER BY region, total_sales DESC, state"""

MONTHLY_KPI = CLEANED_CTES + f"""SELECT order_year, order_month, strftime(make_date(order_year, order_month, 1), '%B') AS month_name,
  strftime(make_date(order_year, order_month, 1), '%Y-%m') AS year_month, total_sales, total_profit, total_quantity,
  order_count, unique_customers, {_MARGIN}, {per_count_sql('total_sales', 'order_count')} AS avg_order_value
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             {_TOTALS}, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_name) AS unique_customers
      FROM lines GROUP BY 1, 2)
ORDER BY order_year, order_month"""

_SEGMENTS_BASE = """SELECT customer_name, count(DISTINCT order_id) AS order_count, sum(amount) AS total_spend,
  sum(profit) AS total_profit, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM lines GROUP BY customer_name"""
_TIER = ("CASE WHEN total_spend >= 10000 THEN 'Platinum' WHEN total_spend >= 5000 THEN 'Gold' "
         "WHEN total_spend >= 2000 THEN 'Silver' ELSE 'Bronze' END")

CUSTOMER_SEGMENTS = CLEANED_CTES + f"""SELECT customer_name, order_count, total_spend, total_profit, first_order_date,
  last_order_date, CAST(last_order_date - first_order_date AS INTEGER) AS customer_lifespan_days,
  {per_count_sql('total_spend', 'order_count')} AS avg_order_value, {_TIER} AS customer_tier,
  ((2000 * (rank() OVER (ORDER BY total_spend) - 1) + greatest(count(*) OVER () - 1, 1)) // (2 * greatest(count(*) OVER () - 1, 1))) / 10.0 AS spend_percentile
FROM ({_SEGMENTS_BASE})
ORDER BY total_spend DESC, customer_name"""

PRODUCT_PERFORMANCE = CLEANED_CTES + f"""SELECT category, sub_category, total_sales, total_profit, total_quantity, order_count,
  {_MARGIN}, {half_away(cents('total_sales'), '(total_quantity::HUGEINT * 100)')} AS avg_selling_price,
  CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS rank_in_category,
  CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS overall_rank
FROM (SELECT category, sub_category, {_TOTALS}, count(DISTINCT order_id) AS order_count
      FROM details GROUP BY category, sub_category)
ORDER BY total_sales DESC, category, sub_category"""

KPI_SUMMARY = CLEANED_CTES + """SELECT * FROM (
  SELECT 'Total Sales' AS kpi, CAST(sum(amount) AS VARCHAR) AS value FROM details
  UNION ALL SELECT 'Total Profit', CAST(sum(profit) AS VARCHAR) FROM details
  UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS VARCHAR) FROM details
  UNION ALL SELECT 'Total Orders', CAST(count(DISTINCT order_id) AS VARCHAR) FROM details
  UNION ALL SELECT 'Categories', CAST(count(DISTINCT category) AS VARCHAR) FROM details
  UNION ALL SELECT 'Sub-Categories', CAST(count(DISTINCT sub_category) AS VARCHAR) FROM details
  UNION ALL SELECT 'Unique Customers', CAST(count(DISTINCT customer_name) AS VARCHAR) FROM cleaned_orders
  UNION ALL SELECT 'States Covered', CAST(count(DISTINCT state) AS VARCHAR) FROM cleaned_orders)"""

LINE_MEASURE_RANGES = CLEANED_CTES + """SELECT min(amount) AS min_amount, max(amount) AS max_amount,
  CAST(avg(amount) AS DOUBLE) AS avg_amount, min(profit) AS min_profit, max(profit) AS max_profit,
  min(quantity) AS min_qty, max(quantity) AS max_qty FROM details"""

# ------------------------------------------------------------------ raw audits

DUPLICATE_ORDER_KEYS = """SELECT order_id, count(*) AS occurrences FROM raw_order_headers
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1 ORDER BY occurrences DESC, order_id"""

NON_NUMERIC_LINE_VALUES = f"""SELECT * FROM raw_order_lines
WHERE (amount IS NOT NULL AND NOT regexp_full_match(amount, {_PLAIN}))
   OR (profit IS NOT NULL AND NOT regexp_full_match(profit, {_PLAIN}))
   OR (quantity IS NOT NULL AND NOT regexp_full_match(quantity, {_PLAIN}))"""

MALFORMED_ORDER_DATES = """SELECT * FROM raw_order_headers
WHERE order_date IS NOT NULL AND NOT regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')"""


def _non_positive(c: str) -> str:
    return (f"(regexp_full_match(trim({c}), {_PLAIN}) AND (starts_with(trim({c}), '-') "
            f"OR regexp_full_match(trim({c}), '0+(\\.0+)?')))")


NON_POSITIVE_LINE_VALUES = f"""SELECT * FROM raw_order_lines
WHERE coalesce({_non_positive('amount')} OR {_non_positive('quantity')}, false)"""

DISTINCT_DIMENSION_VALUES = """SELECT * FROM (
  SELECT DISTINCT 'category' AS column_name, category AS value FROM raw_order_lines
  UNION SELECT DISTINCT 'sub_category', sub_category FROM raw_order_lines
  UNION SELECT DISTINCT 'payment_mode', payment_mode FROM raw_order_lines
  UNION SELECT DISTINCT 'state', state FROM raw_order_headers)
ORDER BY column_name, value ASC NULLS LAST"""


def _audit_rows() -> str:
    parts = []
    for c in ["order_id", "order_date", "customer_name", "state", "city"]:
        parts.append(f"SELECT 'stg_orders', 'null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM raw_order_headers")
        parts.append(f"SELECT 'stg_orders', 'blank', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') "
                     f"FROM raw_order_headers")
    parts.append("SELECT 'stg_orders', 'duplicate_key', 'order_id', count(*) FROM "
                 "(SELECT order_id FROM raw_order_headers WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    parts.append("SELECT 'stg_orders', 'malformed_date', 'order_date', count(*) FILTER (WHERE order_date IS NOT NULL "
                 "AND NOT regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')) FROM raw_order_headers")
    for c in _LINE_TEXT.split(", "):
        parts.append(f"SELECT 'stg_details', 'null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM raw_order_lines")
        parts.append(f"SELECT 'stg_details', 'blank', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') "
                     f"FROM raw_order_lines")
    for c in ["amount", "profit", "quantity"]:
        parts.append(f"SELECT 'stg_details', 'non_numeric', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT "
                     f"regexp_full_match({c}, {_PLAIN})) FROM raw_order_lines")
    for c in ["amount", "quantity"]:
        parts.append(f"SELECT 'stg_details', 'non_positive', '{c}', count(*) FILTER (WHERE {_non_positive(c)}) "
                     f"FROM raw_order_lines")
    body = "\n  UNION ALL ".join(parts)
    return (f"SELECT col0 AS table_name, col1 AS check_name, col2 AS column_name, CAST(col3 AS BIGINT) AS violations "
            f"FROM (SELECT * FROM ({body}) t(col0, col1, col2, col3))")


RETAIL_PRE_LOAD_AUDIT = _audit_rows()


def _constraint_rows() -> str:
    parts = []
    for c in ["order_id", "order_date", "customer_name", "state", "city"]:
        parts.append(f"SELECT 'stg_orders', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM raw_order_headers")
    for c, n in [("order_id", 20), ("customer_name", 100), ("state", 100), ("city", 100)]:
        parts.append(f"SELECT 'stg_orders', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) "
                     f"FROM raw_order_headers")
    parts.append("SELECT 'stg_orders', 'unique', 'order_id', coalesce(sum(n), 0) FROM "
                 "(SELECT count(*) AS n FROM raw_order_headers WHERE order_id IS NOT NULL GROUP BY order_id "
                 "HAVING count(*) > 1)")
    for c in _LINE_TEXT.split(", "):
        parts.append(f"SELECT 'stg_details', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM raw_order_lines")
    for c, n in [("order_id", 20), ("category", 50), ("sub_category", 50), ("payment_mode", 30)]:
        parts.append(f"SELECT 'stg_details', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) "
                     f"FROM raw_order_lines")
    parts.append("SELECT 'stg_details', 'foreign_key', 'order_id', count(*) FROM raw_order_lines l "
                 "WHERE l.order_id IS NOT NULL AND l.order_id NOT IN "
                 "(SELECT order_id FROM raw_order_headers WHERE order_id IS NOT NULL)")
    body = "\n  UNION ALL ".join(parts)
    return (f"SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, CAST(col3 AS BIGINT) AS violations "
            f"FROM (SELECT * FROM ({body}) t(col0, col1, col2, col3))")


CONSTRAINT_VIOLATIONS = _constraint_rows()

STAGE_ROW_COUNTS = """SELECT 'stg_orders' AS table_name, count(*) AS row_count FROM raw_order_headers
UNION ALL SELECT 'stg_details', count(*) FROM raw_order_lines"""

_HEADER_REASON = f"""CASE WHEN order_id IS NULL THEN 'null_order_id'
    WHEN _rn > 1 THEN 'duplicate_key'
    WHEN {blank_sql('order_id')} OR {blank_sql('order_date')} OR {blank_sql('customer_name')}
         OR {blank_sql('state')} OR {blank_sql('city')} THEN 'missing_value'
    WHEN {_DATE} IS NULL THEN 'invalid_date'
    WHEN length(upper(trim(order_id))) > 20 OR length({title_sql('customer_name')}) > 100
         OR length({title_sql('state')}) > 100 OR length({title_sql('city')}) > 100 THEN 'too_long'
  END"""

REJECTED_HEADER_ROWS = f"""SELECT order_id, order_date, customer_name, state, city, loaded_date, reason FROM (
  SELECT *, {_HEADER_REASON} AS reason FROM (
    SELECT *, CASE WHEN order_id IS NULL THEN 1 ELSE row_number() OVER (
      PARTITION BY upper(trim(order_id)) ORDER BY {_HEADER_ORDER}) END AS _rn FROM raw_order_headers))
WHERE reason IS NOT NULL"""

_LINE_REASON = f"""CASE WHEN _rn > 1 THEN 'exact_copy'
    WHEN {' OR '.join(blank_sql(c) for c in _LINE_TEXT.split(', '))} THEN 'missing_value'
    WHEN NOT (regexp_full_match(amount, {_PLAIN}) AND regexp_full_match(profit, {_PLAIN})) THEN 'not_numeric'
    WHEN NOT regexp_full_match(quantity, '[0-9]+') OR coalesce(TRY_CAST(quantity AS HUGEINT) NOT BETWEEN 1 AND 2147483647, true)
      THEN 'bad_quantity'
    WHEN TRY_CAST(amount AS DECIMAL(12,2)) IS NULL OR TRY_CAST(profit AS DECIMAL(12,2)) IS NULL THEN 'out_of_range'
    WHEN length(upper(trim(order_id))) > 20 OR length({title_sql('category')}) > 50
      OR length({title_sql('sub_category')}) > 50 OR length({_PAYMENT}) > 30 THEN 'too_long'
    WHEN upper(trim(order_id)) NOT IN (SELECT order_id FROM cleaned_orders) THEN 'orphan'
  END"""

REJECTED_LINE_ROWS = f"""WITH {CLEAN_ORDERS_CTE}
SELECT {_LINE_TEXT}, loaded_date, reason FROM (
  SELECT *, {_LINE_REASON} AS reason FROM (
    SELECT *, row_number() OVER (PARTITION BY {_LINE_TEXT} ORDER BY loaded_date NULLS LAST) AS _rn
    FROM raw_order_lines))
WHERE reason IS NOT NULL"""


def _post_load_rows() -> str:
    parts = []
    for c in ["order_id", "order_date", "customer_name", "state", "city", "etl_loaded_at"]:
        parts.append(f"SELECT 'null_count', 'cleaned_orders.{c}', count(*) FILTER (WHERE {c} IS NULL) FROM cleaned_orders")
    for c in ["detail_id", "order_id", "amount", "profit", "quantity", "category", "sub_category", "payment_mode",
              "etl_loaded_at"]:
        expr = "false" if c in ("detail_id", "etl_loaded_at") else f"{c} IS NULL"
        parts.append(f"SELECT 'null_count', 'cleaned_details.{c}', count(*) FILTER (WHERE {expr}) FROM details")
    parts.append("SELECT 'duplicate_order_ids', 'cleaned_orders', count(*) FROM "
                 "(SELECT order_id FROM cleaned_orders GROUP BY 1 HAVING count(*) > 1)")
    parts.append("SELECT 'orphan_lines', 'cleaned_details', count(*) FROM details "
                 "WHERE order_id NOT IN (SELECT order_id FROM cleaned_orders)")
    parts.append("SELECT 'row_count', 'stg_orders', count(*) FROM raw_order_headers")
    parts.append("SELECT 'row_count', 'stg_details', count(*) FROM raw_order_lines")
    parts.append("SELECT 'row_count', 'cleaned_orders', count(*) FROM cleaned_orders")
    parts.append("SELECT 'row_count', 'cleaned_details', count(*) FROM details")
    body = "\n  UNION ALL ".join(parts)
    return (CLEANED_CTES + f"SELECT col0 AS check_name, col1 AS item, CAST(col2 AS BIGINT) AS value "
            f"FROM (SELECT * FROM ({body}) t(col0, col1, col2))")


RETAIL_POST_LOAD_VALIDATION = _post_load_rows()

# The enriched view without detail_id, whose value is any unique long.
ENRICHED_WITHOUT_ID = CLEANED_CTES + f"""SELECT order_id, order_date, customer_name, state, city, amount, profit, quantity,
  category, sub_category, payment_mode,
  {pct_sql('profit', 'amount')} AS profit_margin_pct,
  {half_away(cents('amount'), '(quantity::HUGEINT * 100)')} AS revenue_per_unit,
  CASE WHEN profit > 0 THEN 'Profitable' WHEN profit < 0 THEN 'Loss' ELSE 'Break Even' END AS profit_flag,
  CAST(day(order_date) AS INTEGER) AS order_day, CAST(month(order_date) AS INTEGER) AS order_month,
  rpad(strftime(order_date, '%B'), 9, ' ') AS order_month_name, strftime(order_date, '%B') AS order_month_name_trim,
  CAST(year(order_date) AS INTEGER) AS order_year, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  'Q' || quarter(order_date) AS quarter_label,
  rpad(strftime(order_date, '%A'), 9, ' ') AS day_name, strftime(order_date, '%A') AS day_name_trim,
  CAST(dayofweek(order_date) AS INTEGER) AS day_of_week, CAST(weekofyear(order_date) AS INTEGER) AS week_of_year,
  strftime(order_date, '%Y-%m') AS year_month,
  CASE category WHEN 'Electronics' THEN 'Tech & Gadgets' WHEN 'Furniture' THEN 'Home & Office'
    WHEN 'Clothing' THEN 'Fashion & Apparel' ELSE 'Other' END AS category_bucket,
  CASE WHEN state IN ('Uttar Pradesh', 'Delhi', 'Punjab', 'Rajasthan', 'Haryana', 'Himachal Pradesh', 'Uttarakhand',
                      'Jammu & Kashmir') THEN 'North'
       WHEN state IN ('Maharashtra', 'Gujarat', 'Goa') THEN 'West'
       WHEN state IN ('Madhya Pradesh', 'Chhattisgarh') THEN 'Central'
       WHEN state IN ('Karnataka', 'Tamil Nadu', 'Andhra Pradesh', 'Telangana', 'Kerala') THEN 'South'
       WHEN state IN ('West Bengal', 'Odisha', 'Jharkhand', 'Bihar') THEN 'East'
       WHEN state = 'Assam' THEN 'Northeast' ELSE 'Other' END AS state_region,
  CASE payment_mode WHEN 'COD' THEN 'Cash' WHEN 'EMI' THEN 'Deferred' WHEN 'UPI' THEN 'Digital'
    WHEN 'Credit Card' THEN 'Card' WHEN 'Debit Card' THEN 'Card' ELSE 'Other' END AS payment_type_group,
  CASE WHEN amount >= 5000 THEN 'High Value' WHEN amount >= 2000 THEN 'Mid Value' ELSE 'Low Value' END
    AS order_value_segment
FROM lines"""

# Cleaned lines without detail_id and etl_loaded_at, as a multiset.
CLEANED_LINES_WITHOUT_ID = CLEANED_CTES + "SELECT * FROM details"

# Orders after upserting every delivery batch (one loaded_date) in date order:
# per key, the valid first row of the latest batch that has one.
INCREMENTAL_ORDERS = f"""WITH _h AS (
  SELECT *, upper(trim(order_id)) AS _k FROM raw_order_headers WHERE order_id IS NOT NULL
), _hf AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loaded_date, _k ORDER BY {_HEADER_ORDER}) AS _rn
                 FROM _h) WHERE _rn = 1
), _valid AS (
  SELECT _k AS order_id, {_DATE} AS order_date, {title_sql('customer_name')} AS customer_name,
         {title_sql('state')} AS state, {title_sql('city')} AS city, loaded_date AS last_loaded_date
  FROM _hf
  WHERE NOT ({blank_sql('order_id')} OR {blank_sql('order_date')} OR {blank_sql('customer_name')}
             OR {blank_sql('state')} OR {blank_sql('city')})
    AND {_DATE} IS NOT NULL
    AND length(_k) <= 20 AND length({title_sql('customer_name')}) <= 100
    AND length({title_sql('state')}) <= 100 AND length({title_sql('city')}) <= 100
)
SELECT order_id, order_date, customer_name, state, city, last_loaded_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_loaded_date DESC) AS _rn FROM _valid
) WHERE _rn = 1"""

# Cleaned lines with profit above 0, without their surrogate id.
PROFITABLE_LINES = CLEANED_CTES + "SELECT * FROM details WHERE profit > 0"

CUSTOMER_RETENTION_COHORTS = CLEANED_CTES + """, bought AS (
  SELECT customer_name, date_trunc('month', order_date)::DATE AS month, amount FROM lines),
joined AS (SELECT customer_name, min(month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM joined GROUP BY 1),
steps AS (SELECT cohort_month, cohort_customers, CAST(unnest(range(0, 1 + date_diff('month', cohort_month, (SELECT max(month) FROM bought)))) AS INTEGER)
  AS months_since FROM sizes),
sold AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_name) AS active, sum(amount) AS sales
  FROM bought JOIN joined USING (customer_name) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, coalesce(active, 0) AS active_customers,
  CAST(round(CAST(100 * coalesce(active, 0) AS DECIMAL(18, 6)) / cohort_customers, 2) AS DECIMAL(5, 2)) AS retention_pct,
  CAST(coalesce(sales, 0) AS DECIMAL(22, 2)) AS total_sales
FROM steps LEFT JOIN sold USING (cohort_month, months_since) ORDER BY 1, 2"""

PRODUCTS_BOUGHT_TOGETHER = CLEANED_CTES + """, bought AS (SELECT DISTINCT order_id, category, sub_category FROM lines),
single AS (SELECT category, sub_category, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (SELECT a.category AS category_a, a.sub_category AS sub_category_a, b.category AS category_b, b.sub_category AS sub_category_b,
    count(*) AS orders_together
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND (a.category, a.sub_category) < (b.category, b.sub_category) GROUP BY ALL)
SELECT category_a, sub_category_a, category_b, sub_category_b, a.n AS orders_a, b.n AS orders_b, orders_together,
  100.0::DOUBLE * orders_together / (SELECT count(DISTINCT order_id) FROM bought) AS support_pct,
  orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.category = category_a AND a.sub_category = sub_category_a
JOIN single b ON b.category = category_b AND b.sub_category = sub_category_b"""


def _log_of(table: str, rejected: str, repeated: str) -> str:
    return f"""SELECT '{table}' AS table_name, loaded_date, d.n AS delivered_rows,
  CAST(d.n - coalesce(r.repeated, 0) - coalesce(r.invalid, 0) AS BIGINT) AS loaded_rows,
  coalesce(r.repeated, 0) AS repeated_rows, coalesce(r.invalid, 0) AS invalid_rows,
  CAST(({half_away('(coalesce(r.invalid, 0)::HUGEINT * 100)', 'd.n::HUGEINT')}) AS DECIMAL(5,2)) AS error_rate_pct
FROM (SELECT loaded_date, count(*) AS n FROM {table} GROUP BY 1) d
LEFT JOIN (SELECT loaded_date, count(*) FILTER (WHERE reason = '{repeated}') AS repeated,
                  count(*) FILTER (WHERE reason <> '{repeated}') AS invalid
           FROM ({rejected}) GROUP BY 1) r USING (loaded_date)"""


# Rows delivered, loaded, repeated and invalid in each batch of both exports.
RETAIL_LOAD_LOG = (_log_of("raw_order_headers", REJECTED_HEADER_ROWS, "duplicate_key") + "\nUNION ALL\n"
                   + _log_of("raw_order_lines", REJECTED_LINE_ROWS, "exact_copy"))
