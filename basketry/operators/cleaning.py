"""Cleaning of raw invoice lines.

The rules, in the order the preprocessing stage applies them:

1. drop lines equal to another line in all eight columns (null equals
   null, NaN counts as null, numbers compare by value);
2. fill a missing description with ``Unknown Product``;
3. drop lines without a customer number;
4. parse the invoice date and drop lines where it cannot be read;
5. drop cancellations: invoice numbers starting with upper-case ``C``
   (a missing number reads as ``nan`` and stays);
6. keep lines with a positive quantity and a positive unit price.

Rules 3 to 6 look only at a line's own values, so a line and its copies
pass or fail together.  :func:`clean_transactions` therefore filters
before it removes duplicates, which shrinks the one shuffle the cleaning
needs, and fills descriptions after it, so lines that become equal only
through the fill are both kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import (
    invoice_hour, invoice_month, invoice_no_text, nan_to_null,
    parse_invoice_date, to_customer_id, weekend_flag,
)

# The eight column names every invoice-line source must carry.
REQUIRED_COLUMNS = (
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)

PLACEHOLDER_DESCRIPTION = "Unknown Product"

RAW_TYPES = {
    "InvoiceNo": "string", "StockCode": "string", "Description": "string",
    "Quantity": "bigint", "InvoiceDate": "string", "UnitPrice": "double",
    "CustomerID": "double", "Country": "string",
}

# Names of the cleaning steps, as reported by the funnel and the quarantine.
FUNNEL_STEPS = (
    "raw", "deduplicated", "description_filled", "customer_present",
    "date_valid", "not_cancelled", "positive",
)


def missing_columns(columns: Iterable[str]) -> list[str]:
    """Required names absent from ``columns`` (exact, case-sensitive), sorted."""
    present = set(columns)
    return sorted(name for name in REQUIRED_COLUMNS if name not in present)


def require_columns(df: DataFrame) -> DataFrame:
    """Fail with the sorted missing names unless all eight columns exist."""
    missing = missing_columns(df.columns)
    if missing:
        raise ValueError(f"Missing required invoice-line columns: {missing}")
    return df


def original_lines(df: DataFrame) -> DataFrame:
    """The eight columns by name and type, their values as delivered."""
    require_columns(df)
    return df.select(*(F.col(name).cast(kind).alias(name) for name, kind in RAW_TYPES.items()))


def comparable(name: str) -> Column:
    """A column's value as duplicates are judged: NaN reads as null."""
    return nan_to_null(name) if RAW_TYPES[name] == "double" else F.col(name)


def typed_lines(df: DataFrame) -> DataFrame:
    """The eight columns by name and type, NaN read as null.

    Extra columns are dropped: equality of lines is judged on the eight.
    """
    return original_lines(df).select(*(comparable(name).alias(name) for name in RAW_TYPES))


# ---------------------------------------------------------------- rules
# Written against the columns as read (cast by name, a no-op for typed
# input), so Catalyst can push the comparisons down to the Parquet scan.

def _as_read(name: str) -> Column:
    return F.col(name).cast(RAW_TYPES[name])


def has_customer() -> Column:
    """The line carries a customer number (NaN counts as missing)."""
    c = _as_read("CustomerID")
    return c.isNotNull() & ~F.isnan(c)


def not_cancelled() -> Column:
    """The invoice number, as text, does not start with upper-case ``C``."""
    return ~invoice_no_text(_as_read("InvoiceNo")).startswith("C")


def is_positive() -> Column:
    """Quantity and unit price are both positive (null or NaN fails)."""
    q, p = _as_read("Quantity"), _as_read("UnitPrice")
    return (q > 0) & (p > 0) & ~F.isnan(p)


def passes(rule: Column) -> Column:
    """A rule as a definite true / false (a null input fails)."""
    return F.coalesce(rule, F.lit(False))


# ------------------------------------------------------ single-rule steps

def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """One line per distinct combination of the eight columns."""
    return typed_lines(lines).dropDuplicates()


def fill_description(lines: DataFrame) -> DataFrame:
    """Fill missing descriptions after duplicate removal."""
    return drop_duplicate_lines(lines).fillna({"Description": PLACEHOLDER_DESCRIPTION})


def drop_missing_customer(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer number; repeats are kept."""
    return original_lines(require_columns(lines).filter(has_customer()))


def drop_invalid_dates(lines: DataFrame) -> DataFrame:
    """Lines whose date parses, with the parsed wall-clock time."""
    typed = original_lines(lines)
    return (typed.withColumn("InvoiceDate", parse_invoice_date("InvoiceDate"))
            .filter(F.col("InvoiceDate").isNotNull()))


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Lines whose invoice number, as text, does not start with ``C``."""
    return (original_lines(lines).withColumn("InvoiceNo", invoice_no_text("InvoiceNo"))
            .filter(~F.col("InvoiceNo").startswith("C")))


def keep_positive_lines(lines: DataFrame) -> DataFrame:
    """Lines with positive quantity and price, unchanged; null or NaN fails."""
    return original_lines(require_columns(lines).filter(is_positive()))


def parse_invoice_dates(lines: DataFrame) -> DataFrame:
    """Each distinct non-null invoice-date text with its parsed time."""
    return (lines.select(F.col("InvoiceDate").cast("string").alias("InvoiceDate"))
            .filter(F.col("InvoiceDate").isNotNull()).distinct()
            .withColumn("parsed", parse_invoice_date("InvoiceDate")))


# ------------------------------------------------------------ the chain

def with_line_features(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed clean columns plus line revenue and calendar features.

    Expects the eight columns with ``_ts`` holding the parsed date; the
    ``keep`` columns are carried in front unchanged.
    """
    return lines.select(
        *keep,
        invoice_no_text("InvoiceNo").alias("InvoiceNo"),
        "StockCode",
        F.coalesce("Description", F.lit(PLACEHOLDER_DESCRIPTION)).alias("Description"),
        "Quantity",
        F.col("_ts").alias("InvoiceDate"),
        "UnitPrice",
        to_customer_id("CustomerID").alias("CustomerID"),
        "Country",
        (F.col("Quantity") * F.col("UnitPrice")).alias("LineTotal"),
        invoice_month("_ts").alias("InvoiceMonth"),
        invoice_hour("_ts").alias("InvoiceHour"),
        weekend_flag("_ts").alias("WeekendFlag"),
    )


def passing_lines(lines: DataFrame) -> DataFrame:
    """Typed lines that pass rules 3 to 6, with the parsed date as ``_ts``."""
    kept = require_columns(lines).filter(has_customer() & not_cancelled() & is_positive())
    return (typed_lines(kept)
            .withColumn("_ts", parse_invoice_date("InvoiceDate"))
            .filter(F.col("_ts").isNotNull()))


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Cleaned lines with ``LineTotal``, month, hour and weekend flag.

    Filtering first and removing duplicates second gives the same rows as
    the other order (the filters are functions of the line's own values)
    while shuffling only surviving lines.  The duplicate removal is an
    aggregation with a map-side partial step, so a line repeated very many
    times is collapsed before it reaches the shuffle.
    """
    kept = passing_lines(lines).dropDuplicates(list(REQUIRED_COLUMNS))
    return with_line_features(kept)


# ----------------------------------------------------------- audits

#: Copies of one rejected line that a single row is expanded to.
COPIES_PER_BLOCK = 10_000


def _rule_flags(typed: DataFrame) -> DataFrame:
    ts = parse_invoice_date("InvoiceDate")
    return typed.select(
        "*",
        passes(has_customer()).alias("_customer"),
        ts.isNotNull().alias("_date"),
        passes(not_cancelled()).alias("_not_cancelled"),
        passes(is_positive()).alias("_positive"),
    )


def cleaning_funnel(lines: DataFrame) -> DataFrame:
    """Rows remaining after each cumulative cleaning step.

    One shuffle: duplicates are grouped with a count of copies, then one
    global aggregate counts the surviving distinct lines step by step.
    """
    typed = typed_lines(lines)
    groups = typed.groupBy(*REQUIRED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = _rule_flags(groups)
    c1 = F.col("_customer")
    c2 = c1 & F.col("_date")
    c3 = c2 & F.col("_not_cancelled")
    c4 = c3 & F.col("_positive")
    totals = flagged.agg(
        F.sum("_copies").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col("Description").isNull()).alias("filled"),
        F.count_if(c1).alias("customer_present"),
        F.count_if(c2).alias("date_valid"),
        F.count_if(c3).alias("not_cancelled"),
        F.count_if(c4).alias("positive"),
    )
    steps = F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                 F.coalesce(F.col(name if name != "description_filled" else "deduplicated"),
                            F.lit(0)).cast("bigint").alias("rows"),
                 (F.coalesce(F.col("filled"), F.lit(0)) if name == "description_filled"
                  else F.lit(0)).cast("bigint").alias("filled"))
        for i, name in enumerate(FUNNEL_STEPS)
    ])
    return totals.select(F.inline(steps))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every raw line that cleaning removes, with the first rule it fails.

    Of each group of equal lines one copy is judged by rules 3 to 6 and
    all other copies are ``duplicate``.  Lines are grouped once with their
    number of copies, so a line repeated very many times collapses before
    the shuffle.  The copies are written out again in blocks of
    ``COPIES_PER_BLOCK``, which are dealt over all tasks.
    """
    no_price, no_customer = F.isnan("UnitPrice"), F.isnan("CustomerID")
    # Missing and NaN values are equal in a group, but each copy keeps its own.
    kinds = {"_no_nan": ~no_price & ~no_customer, "_nan_price": no_price & ~no_customer,
             "_nan_customer": ~no_price & no_customer, "_nan_both": no_price & no_customer}
    keys = [comparable(c).alias(c) for c in REQUIRED_COLUMNS]
    groups = (original_lines(lines).select(*keys, *(kind.alias(k) for k, kind in kinds.items()))
              .groupBy(*REQUIRED_COLUMNS).agg(*(F.count_if(F.col(k)).alias(k) for k in kinds)))
    rule = (F.when(~F.col("_customer"), "missing_customer")
            .when(~F.col("_date"), "invalid_date")
            .when(~F.col("_not_cancelled"), "cancellation")
            .when(~F.col("_positive"), "non_positive"))

    nan, before, parts = F.lit(float("nan")), F.lit(0), []
    for k in kinds:
        price = nan if k in ("_nan_price", "_nan_both") else F.col("UnitPrice")
        customer = nan if k in ("_nan_customer", "_nan_both") else F.col("CustomerID")
        judged = ((before == 0) & (F.col(k) > 0)).cast("bigint")
        for reason, copies in ((rule, judged), (F.lit("duplicate"), F.col(k) - judged)):
            parts.append(F.struct(price.alias("price"), customer.alias("customer"),
                                  reason.alias("reason"), copies.alias("copies")))
        before = before + F.col(k)
    blocks = (_rule_flags(groups)
              .withColumn("_part", F.explode(F.filter(
                  F.array(*parts), lambda p: (p["copies"] > 0) & p["reason"].isNotNull())))
              .withColumn("_start", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.col("_part.copies") - 1,
                  F.lit(COPIES_PER_BLOCK).cast("bigint"))))
              .repartition("InvoiceNo", "StockCode", "_start"))
    size = F.least(F.lit(COPIES_PER_BLOCK), F.col("_part.copies") - F.col("_start")).cast("int")
    return (blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
            .withColumns({"UnitPrice": F.col("_part.price"), "CustomerID": F.col("_part.customer")})
            .select(*REQUIRED_COLUMNS, F.col("_part.reason").alias("reason")))


# ------------------------------------------------------- reference SQL
# DuckDB SQL over a view ``invoice_lines`` stating what the cleaning
# queries return; the tests compare the Spark jobs against it.

TYPED_LINES_CTE = """typed AS (
  SELECT CAST(InvoiceNo AS VARCHAR) AS InvoiceNo, CAST(StockCode AS VARCHAR) AS StockCode,
         CAST(Description AS VARCHAR) AS Description, CAST(Quantity AS BIGINT) AS Quantity,
         CAST(InvoiceDate AS VARCHAR) AS InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID,
         CAST(Country AS VARCHAR) AS Country
  FROM invoice_lines)"""

# Invoice-date text to timestamp: year-first with space or T, or month-first with slashes.
PARSE_DATE_SQL = """(CASE
  WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}})?')
    THEN TRY_CAST(replace({d}, 'T', ' ') AS TIMESTAMP)
  WHEN regexp_full_match({d}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}(:\\d{{2}})?')
    THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d',
      CAST(regexp_extract({d}, '^(\\d+)/(\\d+)/(\\d+) (\\d+):(\\d+)', 3) AS INT),
      CAST(regexp_extract({d}, '^(\\d+)/(\\d+)/(\\d+) (\\d+):(\\d+)', 1) AS INT),
      CAST(regexp_extract({d}, '^(\\d+)/(\\d+)/(\\d+) (\\d+):(\\d+)', 2) AS INT),
      CAST(regexp_extract({d}, '^(\\d+)/(\\d+)/(\\d+) (\\d+):(\\d+)', 4) AS INT),
      CAST(regexp_extract({d}, '^(\\d+)/(\\d+)/(\\d+) (\\d+):(\\d+)', 5) AS INT),
      COALESCE(TRY_CAST(regexp_extract({d}, ':(\\d+):(\\d+)$', 2) AS INT), 0)) AS TIMESTAMP)
  END)"""

CLEAN_LINES_CTE = TYPED_LINES_CTE + """,
parsed AS (SELECT *, """ + PARSE_DATE_SQL.format(d="InvoiceDate") + """ AS _ts FROM typed),
deduped AS (SELECT DISTINCT * FROM parsed),
clean AS (
  SELECT COALESCE(InvoiceNo, 'nan') AS InvoiceNo, StockCode,
         COALESCE(Description, 'Unknown Product') AS Description, Quantity,
         _ts AS InvoiceDate, UnitPrice, CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, Country,
         Quantity * UnitPrice AS LineTotal, CAST(month(_ts) AS INT) AS InvoiceMonth,
         CAST(hour(_ts) AS INT) AS InvoiceHour,
         CAST(CASE WHEN isodow(_ts) >= 6 THEN 1 ELSE 0 END AS INT) AS WeekendFlag
  FROM deduped
  WHERE CustomerID IS NOT NULL AND _ts IS NOT NULL
    AND NOT starts_with(COALESCE(InvoiceNo, 'nan'), 'C')
    AND Quantity > 0 AND UnitPrice > 0)"""

_RAW = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_LINES_CTE + " SELECT * FROM clean"
DROP_DUPLICATE_LINES_SQL = "WITH " + TYPED_LINES_CTE + f" SELECT DISTINCT {_RAW} FROM typed"
FILL_DESCRIPTION_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT InvoiceNo, StockCode, COALESCE(Description, 'Unknown Product') AS Description, Quantity,
       InvoiceDate, UnitPrice, CustomerID, Country
FROM (SELECT DISTINCT * FROM typed)"""
DROP_MISSING_CUSTOMER_SQL = "WITH " + TYPED_LINES_CTE + \
    f" SELECT {_RAW} FROM typed WHERE CustomerID IS NOT NULL"
PARSE_INVOICE_DATE_SQL = """
SELECT InvoiceDate, """ + PARSE_DATE_SQL.format(d="InvoiceDate") + """ AS parsed
FROM (SELECT DISTINCT CAST(InvoiceDate AS VARCHAR) AS InvoiceDate FROM invoice_lines
      WHERE InvoiceDate IS NOT NULL)"""
DROP_INVALID_DATES_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT * FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         """ + PARSE_DATE_SQL.format(d="InvoiceDate") + """ AS InvoiceDate,
         UnitPrice, CustomerID, Country FROM typed) WHERE InvoiceDate IS NOT NULL"""
DROP_CANCELLATIONS_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT * FROM (
  SELECT COALESCE(InvoiceNo, 'nan') AS InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
         UnitPrice, CustomerID, Country FROM typed) WHERE NOT starts_with(InvoiceNo, 'C')"""
KEEP_POSITIVE_LINES_SQL = f"""
SELECT {_RAW} FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)"""

_FLAGS = """CustomerID IS NOT NULL AS c1,
  """ + PARSE_DATE_SQL.format(d="InvoiceDate") + """ IS NOT NULL AS c2,
  NOT starts_with(COALESCE(InvoiceNo, 'nan'), 'C') AS c3,
  COALESCE(Quantity > 0 AND UnitPrice > 0, false) AS c4"""

CLEANING_FUNNEL_SQL = "WITH " + TYPED_LINES_CTE + f""",
groups AS (SELECT {_RAW}, COUNT(*) AS copies FROM typed GROUP BY ALL),
flags AS (SELECT *, {_FLAGS} FROM groups),
totals AS (
  SELECT SUM(copies) AS s0, COUNT(*) AS s1, COUNT(*) FILTER (WHERE Description IS NULL) AS filled,
         COUNT(*) FILTER (WHERE c1) AS s3, COUNT(*) FILTER (WHERE c1 AND c2) AS s4,
         COUNT(*) FILTER (WHERE c1 AND c2 AND c3) AS s5,
         COUNT(*) FILTER (WHERE c1 AND c2 AND c3 AND c4) AS s6 FROM flags)
SELECT CAST(step AS INT) AS step, step_name, CAST(rows AS BIGINT) AS rows,
       CAST(filled AS BIGINT) AS filled FROM (
  SELECT 0 AS step, 'raw' AS step_name, s0 AS rows, 0 AS filled FROM totals UNION ALL
  SELECT 1, 'deduplicated', s1, 0 FROM totals UNION ALL
  SELECT 2, 'description_filled', s1, filled FROM totals UNION ALL
  SELECT 3, 'customer_present', s3, 0 FROM totals UNION ALL
  SELECT 4, 'date_valid', s4, 0 FROM totals UNION ALL
  SELECT 5, 'not_cancelled', s5, 0 FROM totals UNION ALL
  SELECT 6, 'positive', s6, 0 FROM totals)"""

REJECTED_LINES_SQL = "WITH " + TYPED_LINES_CTE + f""",
groups AS (SELECT {_RAW}, COUNT(*) AS copies FROM typed GROUP BY ALL),
flags AS (SELECT *, {_FLAGS} FROM groups),
judged AS (
  SELECT *, CASE WHEN NOT c1 THEN 'missing_customer' WHEN NOT c2 THEN 'invalid_date'
                 WHEN NOT c3 THEN 'cancellation' WHEN NOT c4 THEN 'non_positive' END AS rule
  FROM flags)
SELECT {_RAW}, 'duplicate' AS reason FROM judged, generate_series(1, copies - 1) AS g(i)
UNION ALL
SELECT {_RAW}, rule AS reason FROM judged WHERE rule IS NOT NULL"""

RAW_SNAPSHOT_CSV_SQL = "WITH " + TYPED_LINES_CTE + """
SELECT NULLIF(InvoiceNo, '') AS InvoiceNo, NULLIF(StockCode, '') AS StockCode,
       NULLIF(Description, '') AS Description, Quantity, NULLIF(InvoiceDate, '') AS InvoiceDate,
       UnitPrice, CustomerID, NULLIF(Country, '') AS Country FROM typed"""
