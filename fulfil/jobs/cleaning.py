"""Ingest order files and clean the raw extract into analysis-ready tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fulfil.jobs.outputs import Outputs, run_concurrently, write_reports, write_tables
from fulfil.operators import order_files, outliers, quality, repairs
from fulfil.operators.features import with_stored_features
from fulfil.primitives.sizes import repartition_if_small
from fulfil.sources.files import write_table
from fulfil.sources.storage import Location, scratch_folder


def ingest_files(lines: DataFrame, folder: Location) -> Outputs:
    """Load one typed row per order, quarantine invalid lines, and reconcile line counts.

    The table is fully rebuilt from all lines, so reruns cannot create duplicate orders.
    """
    with scratch_folder(folder.spark, "parsed-lines") as temp_dir:
        parsed = write_table(order_files.parse_lines(lines), temp_dir)
        tables = write_tables(
            folder,
            file_orders=order_files.get_latest_accepted_orders(parsed),
            rejected_lines=order_files.rejected_lines(parsed),
        )
        report = order_files.file_report(parsed, tables["file_orders"])
        return tables | write_reports(folder, file_report=report)


def check_rules(orders: DataFrame, folder: Location) -> Outputs:
    """Quarantine orders that violate a data quality rule and count the violations per rule."""
    tables = write_tables(
        folder, quarantined_orders=quality.find_rule_violations(orders)
    )
    summary = quality.rule_summary(tables["quarantined_orders"])
    return tables | write_reports(folder, quality_checks=summary)


def clean_orders(orders: DataFrame, folder: Location, strict: bool = False) -> Outputs:
    """Impute nulls, flag outliers, derive features and write the cleaned table.

    No rows are dropped: orders that violate a rule are copied to quarantine. In ``strict`` mode,
    a violation fails the job after writing the quality reports but before the cleaned table.

    The orders are scanned at most five times: twice for the medians, twice for the outlier fences
    and once for the write, which also collects null counts. Strict mode needs one extra scan.
    """
    spark = folder.spark
    fill_values = repairs.compute_fill_values(orders)
    imputed = repairs.impute(
        orders, fill_values, _nulls=quality.null_bitmask(orders.columns)
    )

    def write_null_audit(audit: DataFrame) -> Outputs:
        n_filled = F.when(
            F.col("column_name").isin(*fill_values), F.col("null_count")
        ).otherwise(0)
        return write_reports(folder, null_audit=audit.withColumn("filled", n_filled))

    rule_outputs = check_rules(imputed.drop("_nulls"), folder) if strict else {}
    if rule_outputs and (
        failed := rule_outputs["quality_checks"].filter(~F.col("passed")).collect()
    ):
        write_null_audit(quality.null_audit(orders))
        details = ", ".join(f"{row.rule} ({row.violations})" for row in failed)
        raise quality.QualityError(
            f"orders break quality rules: {details}; see {folder.path}"
        )

    null_metrics = Observation()
    flagged = outliers.flag_outliers(
        repartition_if_small(imputed), outliers.exact_fences(imputed)
    )
    observed = flagged.observe(
        null_metrics, *quality.null_count_aggregates("_nulls", orders.columns)
    )
    cleaned = write_table(
        with_stored_features(observed.drop("_nulls")), folder / "clean_orders"
    )
    counts = dict.fromkeys(["rows", "never_arrived", *orders.columns], 0)
    if not cleaned.isEmpty():
        counts = null_metrics.get
    counts = spark.sql(
        "SELECT " + ", ".join(f"{n}L AS `{name}`" for name, n in counts.items())
    )
    reports = run_concurrently(
        spark,
        {
            "rules": lambda: rule_outputs
            or check_rules(cleaned.select(*orders.columns), folder),
            "nulls": lambda: write_null_audit(quality.null_audit_from_counts(counts)),
            "rates": lambda: write_reports(
                folder, outlier_rates=outliers.outlier_rates(cleaned)
            ),
        },
    )
    return (
        {"clean_orders": cleaned}
        | reports["rates"]
        | reports["nulls"]
        | reports["rules"]
    )
