"""Retail KPI reports over cleaned lines (``details``) or enriched lines (``lines``).

Conventions shared by every report:
    totals   total_sales, total_profit, total_quantity: sums of amount, profit, quantity
    margin   profit_margin_pct = total_profit / total_sales * 100, 2 places
    orders   order_count = exact number of distinct order_id
    AOV      avg_order_value = total_sales / orders, 2 places

Ratios are exact decimal quotients rounded half away from zero, NULL on a
zero divisor. Reports return rows in their presentation order.

Distinct order counts: a report that also needs a second distinct count first
aggregates to one row per (group, order) and then counts rows, which avoids
Spark's ``Expand`` of one copy of every line per distinct aggregate. Reports
ranked over the whole result (a window without a partition key) rank their
few groups after aggregation, never lines or orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions import numeric as N
from kpiforge.functions.calendar import month_name, year_month
from kpiforge.functions.mappings import REPORT_STATE_REGIONS, invert_groups, lookup
from kpiforge.operators.ranking import rows_below

MONEY_SUM = N.MONEY_SUM


def _totals() -> list[Column]:
    return [
        F.sum("amount").cast(MONEY_SUM).alias("total_sales"),
        F.sum("profit").cast(MONEY_SUM).alias("total_profit"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
    ]


def _margin(profit="total_profit", sales="total_sales") -> Column:
    return N.percent_of(F.col(profit), F.col(sales)).alias("profit_margin_pct")


def _aov(sales="total_sales", orders="order_count") -> Column:
    return N.rounded_ratio(F.col(sales), F.col(orders), MONEY_SUM).alias("avg_order_value")


def order_sums(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Line totals per order id (and ``keys``), under the names of the line columns.

    Summing before a join on order ids leaves one row of each order, however many lines it has.
    """
    return lines.groupBy("order_id", *(keys or [])).agg(
        F.sum("amount").alias("amount"), F.sum("profit").alias("profit"), F.sum(F.col("quantity").cast("bigint")).alias("quantity"))


def _per_order(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per (keys, order_id) with the order's line totals."""
    return (df.groupBy(*keys, "order_id", *(extra or []))
            .agg(F.sum("amount").alias("amount"), F.sum("profit").alias("profit"),
                 F.sum(F.col("quantity").cast("bigint")).alias("quantity")))


def _order_level_totals(df: DataFrame, keys: list[str], extra_distinct: str | None = None) -> DataFrame:
    """Totals and order_count per key via an order-level pre-aggregation.

    ``extra_distinct`` adds ``unique_customers`` counted over the order rows;
    a customer name is a function of its order, so it is carried as a key.
    """
    per_order = _per_order(df, keys, [extra_distinct] if extra_distinct else None)
    # A sum of order sums equals the sum over lines, so it keeps that type.
    aggs = [F.sum("amount").cast(MONEY_SUM).alias("total_sales"),
            F.sum("profit").cast(MONEY_SUM).alias("total_profit"),
            F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("order_count")]
    if extra_distinct:
        aggs.append(F.count_distinct(extra_distinct).alias("unique_customers"))
    return per_order.groupBy(*keys).agg(*aggs)


def kpi_totals(details: DataFrame) -> DataFrame:
    """One row: total sales, profit, units and number of distinct orders."""
    return details.agg(*_totals(), F.count_distinct("order_id").alias("total_orders"))


def avg_order_value(details: DataFrame) -> DataFrame:
    """One row: sales over distinct orders."""
    t = details.agg(F.sum("amount").cast(MONEY_SUM).alias("s"), F.count_distinct("order_id").alias("n"))
    return t.select(N.rounded_ratio(F.col("s"), F.col("n"), MONEY_SUM).alias("avg_order_value"))


def overall_profit_margin(details: DataFrame) -> DataFrame:
    """One row: overall profit margin in percent."""
    t = details.agg(F.sum("profit").alias("p"), F.sum("amount").alias("s"))
    return t.select(N.percent_of(F.col("p"), F.col("s")).alias("overall_profit_margin_pct"))


def sales_by_state(lines: DataFrame) -> DataFrame:
    t = lines.groupBy("state").agg(*_totals(), F.count_distinct("order_id").alias("order_count"))
    return (t.select("state", "total_sales", "total_profit", "total_quantity", "order_count", _margin())
            .orderBy(F.desc("total_sales"), "state"))


def _with_share(t: DataFrame) -> Column:
    return N.percent_of(F.col("total_sales"), F.sum("total_sales").over(Window.partitionBy())).alias(
        "sales_share_pct")


def sales_by_category(details: DataFrame) -> DataFrame:
    t = details.groupBy("category").agg(*_totals())
    return (t.select("category", "total_sales", "total_profit", "total_quantity", _margin(), _with_share(t))
            .orderBy(F.desc("total_sales"), "category"))


def sales_by_subcategory(details: DataFrame) -> DataFrame:
    t = details.groupBy("category", "sub_category").agg(*_totals())
    return (t.select("category", "sub_category", "total_sales", "total_profit", "total_quantity", _margin())
            .orderBy(F.desc("total_sales"), "category", "sub_category"))


def monthly_sales_trend(lines: DataFrame) -> DataFrame:
    """Per calendar month: totals, previous month's sales (previous row in time
    order, even across a gap) and month-over-month growth."""
    d = F.col("order_date")
    t = (lines.groupBy(F.year(d).alias("order_year"), F.month(d).alias("order_month"))
         .agg(*_totals(), F.min(d).alias("_d")))
    w = Window.orderBy("order_year", "order_month")
    prev = F.lag("total_sales").over(w)
    out = t.select("order_year", "order_month", month_name(F.col("_d")).alias("month_name"),
                   year_month(F.col("_d")).alias("year_month"), "total_sales", "total_profit",
                   "total_quantity", prev.alias("prev_month_sales"))
    growth = N.percent_of(F.col("total_sales") - F.col("prev_month_sales"), F.col("prev_month_sales"))
    return out.withColumn("mom_growth_pct", growth).orderBy("order_year", "order_month")


def quarterly_sales(lines: DataFrame) -> DataFrame:
    d = F.col("order_date")
    t = (lines.groupBy(F.year(d).alias("order_year"), F.quarter(d).alias("order_quarter"))
         .agg(*_totals(), F.count_distinct("order_id").alias("order_count")))
    return (t.select("order_year", "order_quarter",
                     F.concat(F.lit("Q"), F.col("order_quarter").cast("string")).alias("quarter_label"),
                     "total_sales", "total_profit", "total_quantity", "order_count")
            .orderBy("order_year", "order_quarter"))


def top_customers(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales, ties by name.

    The rank among all customers equals the rank within the top rows, because
    every customer ranked above a top customer is itself in the top rows; so
    the limit runs first (a distributed top-k) and ranks only ``n`` rows.
    """
    t = (lines.groupBy("customer_name")
         .agg(F.count_distinct("order_id").alias("total_orders"), *_totals()))
    top = t.orderBy(F.desc("total_sales"), "customer_name").limit(n)
    w = Window.orderBy(F.desc("total_sales"))
    return (top.select("customer_name", "total_orders", "total_sales", "total_profit", "total_quantity",
                       _margin(), _aov(orders="total_orders"), F.rank().over(w).alias("sales_rank"))
            .orderBy(F.desc("total_sales"), "customer_name"))


def subcategory_revenue_rank(details: DataFrame) -> DataFrame:
    t = details.groupBy("sub_category", "category").agg(*_totals())
    w = Window.orderBy(F.desc("total_sales"))
    return (t.select("sub_category", "category", "total_sales", "total_profit", "total_quantity", _margin(),
                     F.dense_rank().over(w).alias("revenue_rank"))
            .orderBy(F.desc("total_sales"), "sub_category", "category"))


def profit_by_category(details: DataFrame) -> DataFrame:
    t = details.groupBy("category").agg(F.sum("amount").alias("total_sales"), F.sum("profit").alias("total_profit"),
                                         F.count(F.lit(1)).alias("transaction_count"))
    return (t.select("category", "total_sales", "total_profit",
                     (F.col("total_sales") - F.col("total_profit")).cast(MONEY_SUM).alias("total_cost"),
                     _margin(), "transaction_count")
            .orderBy(F.desc("total_profit"), "category"))


def sales_by_payment_mode(details: DataFrame) -> DataFrame:
    t = details.groupBy("payment_mode").agg(F.count(F.lit(1)).alias("transaction_count"),
                                             F.sum("amount").alias("total_sales"),
                                             F.sum("profit").alias("total_profit"))
    return (t.select("payment_mode", "transaction_count", "total_sales", _with_share(t), _margin())
            .orderBy(F.desc("total_sales"), "payment_mode"))


def top_cities(lines: DataFrame, n: int = 10) -> DataFrame:
    t = lines.groupBy("city", "state").agg(*_totals(), F.count_distinct("order_id").alias("order_count"))
    return t.orderBy(F.desc("total_sales"), "city", "state").limit(n)


def yearly_sales(lines: DataFrame) -> DataFrame:
    t = _order_level_totals(lines.withColumn("order_year", F.year("order_date")), ["order_year"],
                            extra_distinct="customer_name")
    return (t.select("order_year", "total_sales", "total_profit", "total_quantity", "order_count",
                     "unique_customers")
            .orderBy("order_year"))


def profitability_quadrants(details: DataFrame, threshold=5000) -> DataFrame:
    t = details.groupBy("sub_category", "category").agg(*_totals())
    big = F.col("total_sales") >= F.lit(threshold)
    quadrant = (F.when((F.col("total_profit") > 0) & big, F.lit("Star"))
                .when(F.col("total_profit") > 0, F.lit("Question"))
                .when(big, F.lit("Dog"))
                .otherwise(F.lit("Problem")))
    return (t.select("sub_category", "category", "total_sales", "total_profit", "total_quantity", _margin(),
                     quadrant.alias("bcg_quadrant"))
            .orderBy(F.desc("total_profit"), "sub_category", "category"))


def sales_by_region(lines: DataFrame, regions: dict[str, list[str]] = REPORT_STATE_REGIONS) -> DataFrame:
    t = lines.groupBy("state").agg(F.sum("amount").alias("total_sales"), F.sum("profit").alias("total_profit"),
                                   F.count_distinct("order_id").alias("order_count"))
    region = lookup(F.col("state"), invert_groups(regions))
    return (t.select(region.alias("region"), "state", "total_sales", "total_profit", "order_count")
            .orderBy("region", F.desc("total_sales"), "state"))


def monthly_kpi(lines: DataFrame) -> DataFrame:
    """Per calendar month: totals, orders, distinct customers, margin and AOV."""
    d = F.col("order_date")
    keyed = lines.withColumn("order_year", F.year(d)).withColumn("order_month", F.month(d))
    t = _order_level_totals(keyed, ["order_year", "order_month"], extra_distinct="customer_name")
    first_day = F.make_date(F.col("order_year"), F.col("order_month"), F.lit(1))
    return (t.select("order_year", "order_month", month_name(first_day).alias("month_name"),
                     year_month(first_day).alias("year_month"), "total_sales", "total_profit",
                     "total_quantity", "order_count", "unique_customers", _margin(), _aov())
            .orderBy("order_year", "order_month"))


# Spend floors of the customer tiers, highest first.
CUSTOMER_TIERS = [("Platinum", 10000), ("Gold", 5000), ("Silver", 2000)]
DEFAULT_TIER = "Bronze"


def customer_tier(spend: Column, tiers=CUSTOMER_TIERS, default=DEFAULT_TIER) -> Column:
    expr = None
    for name, floor in tiers:
        cond = spend >= F.lit(floor)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer: orders, spend, profit and first and last order date."""
    return (lines.groupBy("customer_name")
            .agg(F.count_distinct("order_id").alias("order_count"), F.sum("amount").cast(MONEY_SUM).alias("total_spend"),
                 F.sum("profit").cast(MONEY_SUM).alias("total_profit"), F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_segments(lines: DataFrame, tiers=CUSTOMER_TIERS, default_tier=DEFAULT_TIER,
                      rank_buckets: int | None = None) -> DataFrame:
    """Customer view: spend, dates, lifespan, AOV, tier and spend percentile.

    The percentile needs a rank over all customers; it is computed by the
    distributed rank in ``ranking`` rather than a single-task window.
    """
    return segments_from_totals(customer_totals(lines), tiers, default_tier, rank_buckets)


def segments_from_totals(t: DataFrame, tiers=CUSTOMER_TIERS, default_tier=DEFAULT_TIER,
                         rank_buckets: int | None = None) -> DataFrame:
    """The customer view from per-customer totals (:func:`customer_totals`).

    The rank reads the totals several times, so a job passes them stored.
    """
    ranked = t.join(rows_below(t, "total_spend", rank_buckets), "total_spend", "left")
    # Tenths of a percent of the other customers, halves rounded up in whole numbers.
    others = F.greatest(F.col("_n") - 1, F.lit(1))
    tenths = F.floor((2000 * F.col("_below") + others) / (2 * others))
    return (ranked.select(
        "customer_name", "order_count", "total_spend", "total_profit", "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifespan_days"),
        _aov("total_spend"),
        customer_tier(F.col("total_spend"), tiers, default_tier).alias("customer_tier"),
        (tenths / 10).alias("spend_percentile"))
        .orderBy(F.desc("total_spend"), "customer_name"))


def product_performance(details: DataFrame) -> DataFrame:
    t = details.groupBy("category", "sub_category").agg(*_totals(),
                                                         F.count_distinct("order_id").alias("order_count"))
    in_cat = Window.partitionBy("category").orderBy(F.desc("total_sales"))
    overall = Window.orderBy(F.desc("total_sales"))
    return (t.select("category", "sub_category", "total_sales", "total_profit", "total_quantity", "order_count",
                     _margin(),
                     N.rounded_ratio(F.col("total_sales"), F.col("total_quantity")).alias("avg_selling_price"),
                     F.rank().over(in_cat).alias("rank_in_category"),
                     F.rank().over(overall).alias("overall_rank"))
            .orderBy(F.desc("total_sales"), "category", "sub_category"))


def _kpi_row(label: str, value: Column) -> Column:
    return F.struct(F.lit(label).alias("kpi"), value.cast("string").alias("value"))


def kpi_summary(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Eight (kpi, value) text rows for a dashboard card: one scan per table."""
    d = details.agg(F.sum("amount").alias("s"), F.sum("profit").alias("p"),
                    F.sum(F.col("quantity").cast("bigint")).alias("q"),
                    F.count_distinct("order_id").alias("o"), F.count_distinct("category").alias("c"),
                    F.count_distinct("sub_category").alias("sc"))
    o = orders.agg(F.count_distinct("customer_name").alias("u"), F.count_distinct("state").alias("st"))
    d_rows = d.select(F.inline(F.array(
        _kpi_row("Total Sales", F.col("s")),  # decimal(22,2) text keeps two decimals
        _kpi_row("Total Profit", F.col("p")),
        _kpi_row("Total Quantity", F.col("q")),
        _kpi_row("Total Orders", F.col("o")),
        _kpi_row("Categories", F.col("c")),
        _kpi_row("Sub-Categories", F.col("sc")),
    )))
    o_rows = o.select(F.inline(F.array(
        _kpi_row("Unique Customers", F.col("u")),
        _kpi_row("States Covered", F.col("st")),
    )))
    return d_rows.unionByName(o_rows)


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and each month since: how many of those customers order again, and their sales.

    ``orders`` holds one row per order. Each cohort runs to the latest order
    month of all orders, including months in which none of its customers order.
    """
    month = F.trunc("order_date", "month")
    # One row per customer and month: a window over a customer then holds no more rows than the calendar has months.
    active = orders.groupBy("customer_name", month.alias("month")).agg(F.sum("amount").alias("sales"))
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_name")))
    months = (first.groupBy("cohort_month", _months_between("month", "cohort_month").alias("months_since"))
              .agg(F.count("*").alias("customers"), F.sum("sales").alias("sales"), F.max("month").alias("month")))
    cohorts = months.groupBy("cohort_month").agg(F.max("month").alias("last"), F.map_from_entries(F.collect_list(
        F.struct("months_since", F.struct("customers", "sales")))).alias("months"))
    latest = cohorts.withColumn("latest", F.max("last").over(Window.partitionBy()))
    since = F.explode(F.sequence(F.lit(0), _months_between("latest", "cohort_month")))
    at = lambda n: F.try_element_at("months", n)
    return (latest.withColumn("months_since", since)
            .select("cohort_month", "months_since", at(F.lit(0)).customers.alias("cohort_customers"),
                    F.coalesce(at(F.col("months_since")).customers, F.lit(0)).alias("active_customers"),
                    F.coalesce(at(F.col("months_since")).sales, F.lit(0)).cast(MONEY_SUM).alias("total_sales"))
            .select("cohort_month", "months_since", "cohort_customers", "active_customers",
                    N.percent_of(F.col("active_customers"), F.col("cohort_customers")).cast("decimal(5,2)").alias("retention_pct"),
                    "total_sales")
            .orderBy("cohort_month", "months_since"))


def _months_between(later: str, earlier: str) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def baskets(order_products: DataFrame) -> DataFrame:
    """``basket, orders``: every set of products bought together, sorted, and how many orders have exactly that set."""
    product = F.struct("category", "sub_category")
    return (order_products.groupBy("order_id").agg(F.array_sort(F.collect_set(product)).alias("basket"))
            .groupBy("basket").agg(F.count("*").alias("orders")))


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of products in common orders, with their support and their lift over chance.

    Equal baskets are counted before they are split into pairs, so the pairs
    grow with the number of different baskets, not of orders.
    """
    basket = F.col("basket")
    pairs = F.flatten(F.transform(basket, lambda a, at: F.transform(
        F.slice(basket, at + 1, F.size(basket)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    together = baskets.select(F.explode(pairs).alias("pair"), "orders").groupBy("pair.a", "pair.b").agg(F.sum("orders").alias("orders"))
    single = baskets.select(F.explode("basket").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    n = baskets.select(F.sum("orders")).scalar()
    one = single.select(F.col("product").alias("a"), F.col("orders").alias("orders_a"))
    other = single.select(F.col("product").alias("b"), F.col("orders").alias("orders_b"))
    return (together.where("a != b").withColumnRenamed("orders", "orders_together").join(one, "a").join(other, "b")
            .select(F.col("a.category").alias("category_a"), F.col("a.sub_category").alias("sub_category_a"),
                    F.col("b.category").alias("category_b"), F.col("b.sub_category").alias("sub_category_b"),
                    "orders_a", "orders_b", "orders_together", (100.0 * F.col("orders_together") / n).alias("support_pct"),
                    (F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
