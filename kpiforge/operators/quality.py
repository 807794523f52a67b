"""Profiling, audits and table contracts.

Audits of one table are computed in a single aggregate pass whose one-row
result is unpivoted into report rows; there is one scan per table however
many checks run. Row-returning audits are plain filters, pushed to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import numeric as N
from kpiforge.operators.ranking import exact_quantiles, quantile
from kpiforge.sources.tables import ORDER_HEADER_TEXT, ORDER_LINE_TEXT

# Zero in plain decimal form: "0", "00", "0.00".
_ZERO = r"^0+(\.0+)?\z"


class DataContractError(ValueError):
    """Raised when a table breaks a rule it is required to satisfy."""


# ------------------------------------------------------------------ generic helpers

def one_row_to_rows(row_df: DataFrame, entries: list[tuple[tuple[str, ...], Column]],
                     names: list[str], value_name: str, value_type: str = "bigint") -> DataFrame:
    """Evaluate the aggregates of ``entries`` in one pass and emit one row per entry.

    Each entry is (labels, aggregate); labels fill ``names`` in order.
    """
    aliases = [f"_a{i}" for i in range(len(entries))]
    agg = row_df.agg(*[a.alias(al) for (_, a), al in zip(entries, aliases)])
    structs = []
    for (labels, _), al in zip(entries, aliases):
        fields = [F.lit(v).cast("string").alias(n) for n, v in zip(names, labels)]
        structs.append(F.struct(*fields, F.col(al).cast(value_type).alias(value_name)))
    return agg.select(F.inline(F.array(*structs)))


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def is_blank_text(c: Column) -> Column:
    """Non-NULL and empty after trimming spaces (tabs are content)."""
    return c.isNotNull() & (F.trim(c) == F.lit(""))


def row_counts(tables: dict[str, DataFrame], label: str = "table_name", out: str = "row_count") -> DataFrame:
    """Labelled row counts of several tables, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias(out)).select(F.lit(name).alias(label), out)
             for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def null_counts(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row: total_rows and null_<col> for each column."""
    cols = list(cols or df.columns)
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def blank_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row: blank_<col> = cells empty after trimming spaces; NULL is not blank."""
    return df.agg(*[count_if(is_blank_text(F.col(c))).alias(f"blank_{c}") for c in cols])


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: rows beyond the first of each group of identical rows (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_keys(df: DataFrame, keys: list[str], out: str = "occurrences") -> DataFrame:
    """Keys seen more than once (compared raw, NULL keys skipped), most frequent first."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) > 1).orderBy(F.desc(out), *keys))


def non_numeric_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any listed column is non-NULL and not a plain signed decimal."""
    cond = None
    for c in cols:
        bad = F.col(c).isNotNull() & ~F.col(c).rlike(N.PLAIN_DECIMAL)
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def malformed_dates(df: DataFrame, col: str, pattern: str = N.DD_MM_YYYY_SHAPE) -> DataFrame:
    """Rows whose non-NULL date text is not shaped like ``pattern`` (shape only)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def is_non_positive_number(c: Column) -> Column:
    """Trimmed text is a plain decimal of zero or less; decided on the text, so
    arbitrarily long numbers need no parse."""
    t = F.trim(c)
    return t.rlike(N.PLAIN_DECIMAL) & (t.startswith("-") | t.rlike(_ZERO))


def non_positive_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any listed column is a number of zero or less."""
    cond = None
    for c in cols:
        bad = is_non_positive_number(F.col(c))
        cond = bad if cond is None else cond | bad
    return df.where(F.coalesce(cond, F.lit(False)))


def orphan_rows(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(*keys).distinct(), keys, "left_anti")


def distinct_values(sources: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Distinct raw values of each listed column, NULL included, one scan per table.

    Sorted by column_name, then value with NULL last.
    """
    parts = []
    for _, (df, cols) in sources.items():
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                             for c in cols])).alias("_kv")).select("_kv.*")
        parts.append(long.distinct())
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.orderBy("column_name", F.asc_nulls_last("value"))


def measure_ranges(details: DataFrame) -> DataFrame:
    """One row: ranges of amount, profit and quantity and the mean amount."""
    return details.agg(
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        (F.sum("amount") / F.count("amount")).cast("double").alias("avg_amount"),
        F.min("profit").alias("min_profit"), F.max("profit").alias("max_profit"),
        F.min("quantity").alias("min_qty"), F.max("quantity").alias("max_qty"))


def value_counts(df: DataFrame, col: str, out: str = "record_count") -> DataFrame:
    """Rows per value of ``col`` (exact), largest first, then by value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).orderBy(F.desc(out), col)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail, naming them, when any required column is missing. Needs no Spark job."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise DataContractError(f"missing required columns: {', '.join(missing)}")


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, Spark type, row count and NULL count."""
    cols = df.columns
    entries = [((str(i + 1), c, df.schema[c].dataType.simpleString()), count_if(F.col(c).isNull()))
               for i, c in enumerate(cols)]
    aliases = [f"_n{i}" for i in range(len(cols))]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[a.alias(al) for (_, a), al in zip(entries, aliases)])
    structs = [F.struct(F.lit(int(lbl[0])).alias("ordinal"), F.lit(lbl[1]).alias("column_name"),
                        F.lit(lbl[2]).alias("data_type"), F.col("_rows").alias("row_count"),
                        F.col(al).alias("null_count"))
               for (lbl, _), al in zip(entries, aliases)]
    return agg.select(F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    The columns are stacked into (column_name, value) rows and aggregated per
    column; quartiles interpolate at position q * (n - 1) of the sorted values.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                  F.col(c).cast("double").alias("v")) for c in cols]))
                     .alias("_kv")).select("_kv.*")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75])
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        quantile(0).alias("p25"), quantile(1).alias("p50"), quantile(2).alias("p75"), "max")


# Texts that spreadsheets and data tools write for a missing value.
MISSING_TEXTS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                 "n/a", "nan", "null"]


def profile_files(records: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """Per file and text column: records, missing values, and the type that all other values fit.

    ``records`` has a ``file_name`` and the columns, ``files`` one row per
    ``file_name``, so that a file without records is there too. NULL, empty text
    and the texts of ``MISSING_TEXTS`` are missing. The type is bigint, double
    or string, NULL where no value is left.
    """
    def kind(c: Column) -> Column:
        whole = c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast("decimal(38,0)").try_cast("bigint").isNotNull()
        return F.when(whole, 1).when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), 2).otherwise(3)

    stats = [F.count(F.lit(1)).alias("_records")]
    for at, name in enumerate(columns):
        missing = F.col(name).isNull() | (F.col(name) == "") | F.col(name).isin(MISSING_TEXTS)
        stats += [count_if(missing).alias(f"_missing_{at}"), F.max(F.when(~missing, kind(F.col(name)))).alias(f"_kind_{at}")]
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.coalesce("_records", F.lit(0)).alias("record_count"),
                              F.coalesce(f"_missing_{at}", F.lit(0)).cast("long").alias("missing_count"),
                              F.when(F.col(f"_kind_{at}") == 1, "bigint").when(F.col(f"_kind_{at}") == 2, "double")
                              .when(F.col(f"_kind_{at}") == 3, "string").alias("inferred_type")) for at, name in enumerate(columns)])
    return files.join(records.groupBy("file_name").agg(*stats), "file_name", "left").select("file_name", F.inline(rows))


# ------------------------------------------------------------------ retail audits

AUDIT_COLUMNS = ["table_name", "check_name", "column_name"]


def retail_pre_load_audit(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Checks of the staged text before cleaning, one row per (table, check, column)."""
    h_entries = []
    for c in ORDER_HEADER_TEXT:
        h_entries.append((("stg_orders", "null", c), count_if(F.col(c).isNull())))
        h_entries.append((("stg_orders", "blank", c), count_if(is_blank_text(F.col(c)))))
    h_entries.append((("stg_orders", "malformed_date", "order_date"),
                      count_if(F.col("order_date").isNotNull() & ~F.col("order_date").rlike(N.DD_MM_YYYY_SHAPE))))
    h_rows = one_row_to_rows(headers, h_entries, AUDIT_COLUMNS, "violations")
    dup = (headers.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
           .agg(count_if(F.col("_n") > 1).alias("violations"))
           .select(F.lit("stg_orders").alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                   F.lit("order_id").alias("column_name"), F.coalesce("violations", F.lit(0)).cast("bigint")
                   .alias("violations")))
    l_entries = []
    for c in ORDER_LINE_TEXT:
        l_entries.append((("stg_details", "null", c), count_if(F.col(c).isNull())))
        l_entries.append((("stg_details", "blank", c), count_if(is_blank_text(F.col(c)))))
    for c in ("amount", "profit", "quantity"):
        l_entries.append((("stg_details", "non_numeric", c),
                          count_if(F.col(c).isNotNull() & ~F.col(c).rlike(N.PLAIN_DECIMAL))))
    for c in ("amount", "quantity"):
        l_entries.append((("stg_details", "non_positive", c), count_if(is_non_positive_number(F.col(c)))))
    l_rows = one_row_to_rows(lines, l_entries, AUDIT_COLUMNS, "violations")
    return h_rows.unionByName(dup).unionByName(l_rows)


CONSTRAINT_COLUMNS = ["table_name", "rule", "column_name"]
ORDER_LENGTHS = {"order_id": 20, "customer_name": 100, "state": 100, "city": 100}
LINE_LENGTHS = {"order_id": 20, "category": 50, "sub_category": 50, "payment_mode": 30}


def retail_constraint_violations(headers: DataFrame, lines: DataFrame, fail: bool = False) -> DataFrame:
    """Rows of the staged tables, taken raw, that would break the cleaned
    tables' not-null, unique, foreign-key and length rules.

    The unique rule counts rows whose id occurs more than once; the foreign
    key rule anti-joins line ids with the distinct raw header ids. With
    ``fail`` the job raises when any count is above zero.
    """
    h_entries = [(("stg_orders", "not_null", c), count_if(F.col(c).isNull())) for c in ORDER_HEADER_TEXT]
    h_entries += [(("stg_orders", "max_length", c), count_if(F.length(c) > n)) for c, n in ORDER_LENGTHS.items()]
    h_rows = one_row_to_rows(headers, h_entries, CONSTRAINT_COLUMNS, "violations")
    unique = (headers.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
                   .alias("violations"))
              .select(F.lit("stg_orders").alias("table_name"), F.lit("unique").alias("rule"),
                      F.lit("order_id").alias("column_name"), "violations"))
    l_entries = [(("stg_details", "not_null", c), count_if(F.col(c).isNull())) for c in ORDER_LINE_TEXT]
    l_entries += [(("stg_details", "max_length", c), count_if(F.length(c) > n)) for c, n in LINE_LENGTHS.items()]
    l_rows = one_row_to_rows(lines, l_entries, CONSTRAINT_COLUMNS, "violations")
    header_ids = headers.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    fk = (lines.where(F.col("order_id").isNotNull()).join(header_ids, "order_id", "left_anti")
          .agg(F.count(F.lit(1)).alias("violations"))
          .select(F.lit("stg_details").alias("table_name"), F.lit("foreign_key").alias("rule"),
                  F.lit("order_id").alias("column_name"), "violations"))
    result = h_rows.unionByName(unique).unionByName(l_rows).unionByName(fk)
    if fail:
        broken = result.where(F.col("violations") > 0).collect()
        if broken:
            raise DataContractError("constraint violations: " + ", ".join(
                f"{r.table_name}.{r.column_name} {r.rule}={r.violations}" for r in broken))
    return result


def retail_post_load_validation(headers: DataFrame, lines: DataFrame, orders: DataFrame,
                                details: DataFrame) -> DataFrame:
    """Checks after loading: NULL cells per cleaned column, repeated order ids,
    orphan lines and reconciled row counts, one row per (check_name, item)."""
    names = ["check_name", "item"]
    o_entries = [(("null_count", f"cleaned_orders.{c}"), count_if(F.col(c).isNull())) for c in orders.columns]
    o_entries.append((("row_count", "cleaned_orders"), F.count(F.lit(1))))
    d_entries = [(("null_count", f"cleaned_details.{c}"), count_if(F.col(c).isNull())) for c in details.columns]
    d_entries.append((("row_count", "cleaned_details"), F.count(F.lit(1))))
    dup = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
           .agg(count_if(F.col("_n") > 1).alias("value"))
           .select(F.lit("duplicate_order_ids").alias("check_name"), F.lit("cleaned_orders").alias("item"),
                   F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))
    # Lines are counted for each order id before the ids are compared, so a bulk order is one row.
    counted = details.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    orphans = (counted.join(orders.select("order_id"), "order_id", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("value"))
               .select(F.lit("orphan_lines").alias("check_name"), F.lit("cleaned_details").alias("item"), "value"))
    staged = row_counts({"stg_orders": headers, "stg_details": lines}, label="item", out="value")
    staged = staged.select(F.lit("row_count").alias("check_name"), "item", "value")
    return (one_row_to_rows(orders, o_entries, names, "value")
            .unionByName(one_row_to_rows(details, d_entries, names, "value"))
            .unionByName(dup).unionByName(orphans).unionByName(staged))


def check_constraints(df: DataFrame, not_null: list[str] | None = None, unique: list[str] | None = None,
                      max_length: dict[str, int] | None = None, fail: bool = False,
                      table: str = "table") -> DataFrame:
    """Violation counts of NOT NULL, unique-key and maximum-length rules of one table."""
    entries = [((table, "not_null", c), count_if(F.col(c).isNull())) for c in (not_null or [])]
    entries += [((table, "max_length", c), count_if(F.length(c) > n)) for c, n in (max_length or {}).items()]
    result = one_row_to_rows(df, entries, CONSTRAINT_COLUMNS, "violations") if entries else None
    if unique:
        u = (df.groupBy(*unique).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations"))
             .select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                     F.lit(",".join(unique)).alias("column_name"), "violations"))
        result = u if result is None else result.unionByName(u)
    if fail and result is not None:
        broken = result.where(F.col("violations") > 0).collect()
        if broken:
            raise DataContractError("constraint violations: " + ", ".join(
                f"{r.column_name} {r.rule}={r.violations}" for r in broken))
    return result

