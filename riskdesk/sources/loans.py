"""The loan book: validation, quarantine and merging of update batches.

Raw loan rows are bound to fixed types by column name. Validation flags rows
and never drops or changes them; modelling jobs decide which rows they use.

Update batches carry corrected or new rows for borrowers with the time the
values were true (``as_of``). The current book keeps, per borrower, the update
with the latest ``as_of`` (ties to the larger ``batch_id``), or the original
row when there is none. Because the winner is a maximum, applying batches in
any order, or one batch twice, gives the same book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.sources import store
from riskdesk.sources.tables import LOAN_BOOK_COLUMNS, LOAN_COLUMNS

LOAN_TYPES = {f.name: f.dataType.simpleString() for f in LOAN_COLUMNS}
CURRENT_COLUMNS = LOAN_BOOK_COLUMNS + ["as_of", "batch_id"]


def _nan_or_null(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def typed_loans(raw: DataFrame) -> DataFrame:
    """Select and cast the loan columns by name (a CSV may order them otherwise)."""
    return raw.select(*[F.col(name).try_cast(t).alias(name) for name, t in LOAN_TYPES.items()])


def loan_problems(df: DataFrame, label: str = "default") -> Column:
    """Comma-separated names of the failed checks, or null for a valid row."""
    income, fico = F.col("income"), F.col("fico_score")
    checks = [
        ("null_income", income.isNull()),
        ("null_years_employed", F.col("years_employed").isNull()),
        ("null_fico_score", fico.isNull()),
        ("null_label", F.col(label).isNull()),
        ("fico_out_of_range", fico.isNotNull() & ~fico.between(300, 850)),
        ("bad_income", income.isNotNull() & (F.isnan(income) | (income <= 0))),
        ("negative_amount", _nan_or_null(F.col("loan_amt_outstanding"))
         | _nan_or_null(F.col("total_debt_outstanding"))
         | (F.col("loan_amt_outstanding") < 0) | (F.col("total_debt_outstanding") < 0)),
    ]
    joined = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.when(joined != "", joined)


def validate_loans(raw: DataFrame) -> DataFrame:
    """Every loan row with ``default`` renamed ``is_default`` and the ``valid``
    and ``problems`` columns added."""
    typed = typed_loans(raw)
    problems = loan_problems(typed)
    return typed.select(*[F.col(c) for c in LOAN_BOOK_COLUMNS if c != "default"],
                        F.col("default").alias("is_default"),
                        problems.isNull().alias("valid"), problems.alias("problems"))


def ingest_loan_book(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the validated loan table to ``out_dir/loans`` and its invalid rows to
    ``out_dir/quarantine``; returns the written loan table."""
    store.write_table(validate_loans(raw), f"{out_dir}/loans")
    loans = spark.read.parquet(f"{out_dir}/loans")
    store.write_table(loans.where(~F.col("valid")), f"{out_dir}/quarantine")
    return loans


def _winner_order(source_rank: Column) -> Column:
    return F.struct(source_rank.alias("src"), F.col("as_of"), F.col("batch_id"),
                    *[F.col(c) for c in LOAN_BOOK_COLUMNS if c != "customer_id"])


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge update rows into a loan table.

    ``current`` holds loan-book columns and, optionally, ``as_of`` and
    ``batch_id`` of the update that produced each row. Original rows rank below
    every update; among updates the latest ``as_of`` wins, then the larger
    ``batch_id``; differing rows still tied go to the largest remaining values
    in column order (null lowest), so the result is deterministic.

    Updates are first reduced to one winner per borrower (a grouped ``max``
    combined map-side). Rows of untouched borrowers pass through an anti-join
    on the winners' keys, and only touched borrowers are settled between their
    current row and the winning update. When the updated borrowers are few,
    adaptive execution broadcasts their keys, so the book is scanned but never
    shuffled.
    """
    if "as_of" not in current.columns:
        current = current.withColumns({"as_of": F.lit(None).cast("timestamp"),
                                       "batch_id": F.lit(None).cast("string")})
    current = current.select(*CURRENT_COLUMNS)
    winners = (updates.groupBy("customer_id")
               .agg(F.max(_winner_order(F.lit(1))).alias("w"))
               .select("customer_id", *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS
                                        if c != "customer_id"]))
    keys = winners.select("customer_id")
    untouched = current.join(keys, "customer_id", "left_anti")
    touched = current.join(keys, "customer_id", "left_semi")
    rank = F.when(F.col("as_of").isNull(), 0).otherwise(1)
    settled = (touched.select(*CURRENT_COLUMNS, rank.alias("_rank"))
               .unionByName(winners.select(*CURRENT_COLUMNS, F.lit(1).alias("_rank")))
               .groupBy("customer_id").agg(F.max(_winner_order(F.col("_rank"))).alias("w"))
               .select("customer_id", *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS
                                        if c != "customer_id"]))
    return untouched.unionByName(settled)


def refresh_loan_book(book: DataFrame, updates: DataFrame) -> DataFrame:
    """The current loan book after applying every update row."""
    return merge_updates(book, updates)


def apply_update_batches(spark: SparkSession, book: DataFrame, updates: DataFrame,
                         state_dir: str) -> DataFrame:
    """Upsert update batches into the current loan table kept under ``state_dir``.

    The table is stored as numbered snapshots ``state_dir/current/v=<n>``; the
    batches already applied are listed in ``state_dir/applied``. A run merges
    only batches not yet listed into the newest complete snapshot, writes the
    next snapshot, then records the batches with their numbers of rows; a batch that has
    other rows than recorded is merged again. A run stopped anywhere resumes
    from the last recorded batch: a snapshot written without its record is
    simply merged again, which the merge law makes harmless.
    """
    current_root = f"{state_dir}/current"
    done = [name for name in store.list_children(spark, current_root) if name.startswith("v=")
            and store.path_exists(spark, f"{current_root}/{name}/_SUCCESS")]
    versions = sorted(int(name[2:]) for name in done)
    applied_path = f"{state_dir}/applied"
    batches = updates.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    if store.path_exists(spark, f"{applied_path}/_SUCCESS"):
        applied = spark.read.schema("batch_id string, applied_in int, rows long").parquet(applied_path)
        batches = batches.alias("b").join(
            applied.alias("a"), F.expr("b.batch_id <=> a.batch_id AND b.rows = a.rows"), "left_anti")
    pending = updates.alias("u").join(batches.alias("b"), F.expr("u.batch_id <=> b.batch_id"), "left_semi")
    current = spark.read.parquet(f"{current_root}/v={versions[-1]}") if versions else book
    next_version = (versions[-1] + 1) if versions else 1
    target = f"{current_root}/v={next_version}"
    store.write_table(merge_updates(current, pending), target)
    store.write_table(batches.select("batch_id", F.lit(next_version).alias("applied_in"), "rows"),
                      applied_path, mode="append")
    return spark.read.parquet(target)
