"""Reconciliation checks for per-customer rollups.

Rollups are unioned and grouped by customer instead of being joined, so customers present on only
one side are never dropped and duplicate customer ids never cause join fan-out.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillworks.functions.numbers import (
    exact_sum_or_zero,
    nan_to_null,
    null_to_zero,
    round_to_cents,
    replace_nans_with_null,
)
from tillworks.functions.text import without_float_suffix
from tillworks.operators.dedupe import first_per_key, sum_per_key
from tillworks.operators.joins import lookup, materialize_join_side
from tillworks.plans.events import (
    POSITION_COLUMNS,
    rollup_from_sums,
    rollup_sums,
    with_payload_fields,
)
from tillworks.plans.quality import verdict
from tillworks.plans.rollups import MEASURES
from tillworks.plans.sales import deduplicate_source, aggregate_matched_sales
from tillworks.policy import ABSOLUTE_TOLERANCE, RELATIVE_TOLERANCE

THREE_SYSTEMS = ("baseline", "stream", "service")
_EXPORT_KEY = ["export_month", "customer_id"]


def union_rollups(**rollups: DataFrame) -> DataFrame:
    """Union the rollups, tagging each with its keyword name in `export_system`."""
    labelled = (
        rollup.withColumn("export_system", lit(system))
        for system, rollup in rollups.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def union_stages(**tables: DataFrame) -> DataFrame:
    """Union the tables, tagging each with its keyword name in `stage`."""
    labelled = (
        df.select(lit(stage).alias("stage"), "*") for stage, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def compute_control_totals(
    order_tables: Mapping[str, DataFrame], rollups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row, order, customer, revenue and quantity totals for each stage's order table or rollup."""

    def aggregate_totals(
        df: DataFrame, count_col: Column | str, revenue_col: str, quantity_col: str
    ) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            null_to_zero(F.sum(count_col)).alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            exact_sum_or_zero(revenue_col).cast("double").alias("revenue"),
            null_to_zero(F.sum(quantity_col)).alias("quantity_total"),
        )

    return union_stages(
        **{
            stage: aggregate_totals(df, lit(1), "total_amount", "quantity")
            for stage, df in order_tables.items()
        },
        **{
            stage: aggregate_totals(df, "txn_count", "revenue_total", "quantity_total")
            for stage, df in rollups.items()
        },
    )


def _pivot_by_system(
    rollups: DataFrame, keys: Sequence[str], systems: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with a struct per system holding its row count (`rows`) and summed measures."""

    def aggregate_system(system: str) -> Column:
        filter_clause = f"FILTER (WHERE export_system = '{system}')"
        sums = (
            expr(f"sum({measure}) {filter_clause}").alias(measure)
            for measure in MEASURES
        )
        return struct(expr(f"count(*) {filter_clause}").alias("rows"), *sums).alias(
            system
        )

    return rollups.groupBy(*keys).agg(*map(aggregate_system, systems))


def _normalize_ids(rollups: DataFrame) -> DataFrame:
    return rollups.withColumn("customer_id", without_float_suffix("customer_id"))


def _normalize_measures(exports: DataFrame) -> DataFrame:
    """Replace NaN with null, then fill missing ratings with 0, which is how some systems export them."""
    return replace_nans_with_null(exports).fillna(0, ["rating_mean"])


def _is_one_to_one(left: str, right: str) -> Column:
    return expr(f"customer_id IS NOT NULL AND {left}.rows = 1 AND {right}.rows = 1")


def _unmatched_row_count(left: str, right: str) -> Column:
    return F.sum(
        when(_is_one_to_one(left, right), 0).otherwise(
            expr(f"{left}.rows + {right}.rows")
        )
    )


def _max_abs_differences(left: str, right: str, condition: Column) -> list[Column]:
    return [
        null_to_zero(
            F.max(when(condition, expr(f"abs({left}.{name} - {right}.{name})")))
        ).alias(f"max_{name}_diff")
        for name in MEASURES
    ]


def _is_within_tolerance(
    revenue_tolerance: Column | float = ABSOLUTE_TOLERANCE,
) -> Column:
    max_other_diff = greatest(
        *(f"max_{name}_diff" for name in MEASURES if name != "revenue_total")
    )
    return (max_other_diff <= ABSOLUTE_TOLERANCE) & (
        col("max_revenue_total_diff") <= revenue_tolerance
    )


def _is_mismatch(left: Column, right: Column) -> Column:
    return (left.isNull() != right.isNull()) | (
        F.abs(left - right) > ABSOLUTE_TOLERANCE
    )


def validate_batch_rollup(
    rollups: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate the `batch` rollup against the `baseline`, per `period_cols` group or overall if none are given."""
    systems = ["batch", "baseline"]
    normalized = _normalize_measures(rollups.where(col("export_system").isin(systems)))
    is_matched = _is_one_to_one(*systems)
    has_null_mismatch = expr(
        " OR ".join(
            f"isnull(batch.{name}) != isnull(baseline.{name})" for name in MEASURES
        )
    )
    max_revenue = F.max(when(is_matched, F.abs("baseline.revenue_total")))
    report = (
        _pivot_by_system(normalized, [*period_cols, "customer_id"], systems)
        .groupBy(*period_cols)
        .agg(
            *(
                null_to_zero(F.sum(f"{system}.rows")).alias(f"{system}_groups")
                for system in systems
            ),
            null_to_zero(_unmatched_row_count(*systems)).alias("unpaired_rows"),
            count_if(is_matched & has_null_mismatch).alias("one_sided_nulls"),
            *_max_abs_differences(*systems, is_matched),
            greatest(max_revenue * RELATIVE_TOLERANCE, lit(ABSOLUTE_TOLERANCE)).alias(
                "allowed_total_diff"
            ),
        )
    )
    passed = expr("unpaired_rows = 0 AND one_sided_nulls = 0") & _is_within_tolerance(
        col("allowed_total_diff")
    )
    return report.withColumn("result", verdict(passed))


def compare_systems_pairwise(
    exports: DataFrame, systems: Sequence[str] = THREE_SYSTEMS
) -> DataFrame:
    """Compare each pair of `systems` by month. A month passes only if all of its pairs match."""
    pivoted = _pivot_by_system(
        _normalize_ids(exports).fillna(0, MEASURES), _EXPORT_KEY, systems
    )
    system_pairs = (
        expr(
            f"struct('{left}' AS left_system, '{right}' AS right_system, {left} AS left, {right} AS right)"
        )
        for left, right in combinations(systems, 2)
    )
    sides = ("left", "right")
    report = (
        pivoted.select(*_EXPORT_KEY, inline(array(*system_pairs)))
        .groupBy("export_month", "left_system", "right_system")
        .agg(
            *(F.sum(f"{side}.rows").alias(f"{side}_groups") for side in sides),
            *(
                null_to_zero(F.sum(f"{side}.txn_count")).alias(f"{side}_records")
                for side in sides
            ),
            *(
                exact_sum_or_zero(f"{side}.revenue_total")
                .cast("double")
                .alias(f"{side}_revenue")
                for side in sides
            ),
            _unmatched_row_count(*sides).alias("unmatched_rows"),
            *_max_abs_differences(*sides, _is_one_to_one(*sides)),
        )
        .withColumn("pair_ok", (col("unmatched_rows") == 0) & _is_within_tolerance())
    )
    return report.withColumn(
        "result", verdict(bool_and("pair_ok").over(Window.partitionBy("export_month")))
    )


def compare_key_membership(exports: DataFrame) -> DataFrame:
    """Report, per month, whether each customer is in the baseline rollup, the stream rollup or both."""
    normalized = _normalize_ids(
        exports.where(
            "export_system IN ('baseline', 'stream') AND customer_id IS NOT NULL"
        )
    )
    counts = normalized.groupBy(*_EXPORT_KEY).agg(
        expr("count_if(export_system = 'baseline') AS baseline_rows"),
        expr("count_if(export_system = 'stream') AS stream_rows"),
    )
    presence = (
        when(col("stream_rows") == 0, "baseline_only")
        .when(col("baseline_rows") == 0, "stream_only")
        .otherwise("both")
    )
    membership = counts.select(
        *_EXPORT_KEY, presence.alias("presence"), "baseline_rows", "stream_rows"
    )
    by_month = membership.groupBy("export_month").agg(
        bool_and(col("presence") == "both").alias("key_sets_equal")
    )
    return lookup(
        membership, materialize_join_side(by_month), "export_month", nulls_match=True
    )


def find_baseline_mismatches(exports: DataFrame) -> DataFrame:
    """Return one row per month, system, customer and measure whose value differs from the baseline."""
    unique_rows = (
        _normalize_measures(_normalize_ids(exports))
        .groupBy("export_system", *_EXPORT_KEY)
        .agg(
            count("*").alias("rows"),
            *(F.max(name).cast("double").alias(name) for name in MEASURES),
        )
        .where("rows = 1")
    )
    is_baseline = col("export_system") == "baseline"
    baseline = unique_rows.where(is_baseline).select(
        *_EXPORT_KEY, struct(*MEASURES).alias("baseline")
    )
    stack_args = ", ".join(f"'{name}', baseline.{name}, {name}" for name in MEASURES)
    unpivoted = lookup(
        unique_rows.where(~is_baseline), baseline, _EXPORT_KEY, "inner"
    ).selectExpr(
        "export_month",
        "export_system",
        "customer_id",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, baseline_value, system_value)",
    )
    return unpivoted.where(_is_mismatch(col("baseline_value"), col("system_value")))


def find_order_mismatches(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Return orders that are missing from the sales file or the log, or whose amounts differ between them."""
    file_orders = deduplicate_source(orders, "order_id", "total_amount").select(
        "order_id",
        nan_to_null("total_amount").alias("file_amount"),
        lit(True).alias("in_file"),
    )
    records = with_payload_fields(log, ["order_id", "total_amount"]).where(
        "order_id IS NOT NULL"
    )
    log_orders = first_per_key(
        records.select("order_id", *POSITION_COLUMNS, "total_amount"),
        ["order_id"],
        POSITION_COLUMNS,
    ).select(
        "order_id", col("total_amount").alias("log_amount"), lit(True).alias("in_log")
    )
    mismatch_kind = (
        when(isnull("in_log"), "missing_in_log")
        .when(isnull("in_file"), "missing_in_file")
        .when(_is_mismatch(col("file_amount"), col("log_amount")), "amount_differs")
    )
    joined = file_orders.join(log_orders, "order_id", "full")
    return joined.select(
        "order_id", mismatch_kind.alias("kind"), "file_amount", "log_amount"
    ).where("kind IS NOT NULL")


def compute_batch_sums(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the batch equivalent of the stream's per-customer sums from the matched orders."""
    return aggregate_matched_sales(
        replace_nans_with_null(orders), customers, products, *rollup_sums()
    )


def compare_batch_to_stream(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Compare batch and stream per-customer sums on every measure and return a single-row report."""

    def to_rollup(sums: DataFrame) -> DataFrame:
        merged = sum_per_key(_normalize_ids(sums), ["customer_id"])
        return rollup_from_sums(merged.withColumn("revenue", round_to_cents("revenue")))

    sides = ("batch", "stream")
    pivoted = _pivot_by_system(
        union_rollups(batch=to_rollup(batch), stream=to_rollup(stream)),
        ["customer_id"],
        sides,
    )
    is_matched = expr("batch.rows = stream.rows")
    report = pivoted.agg(
        *(
            null_to_zero(F.sum(f"{side}.rows")).alias(f"{side}_groups")
            for side in sides
        ),
        *(
            null_to_zero(F.sum(f"{side}.txn_count")).alias(f"{side}_records")
            for side in sides
        ),
        expr("count_if(stream.rows = 0) AS batch_only"),
        expr("count_if(batch.rows = 0) AS stream_only"),
        *_max_abs_differences(*sides, is_matched),
        count_if(
            is_matched & expr("isnull(batch.rating_mean) != isnull(stream.rating_mean)")
        ).alias("rating_mismatches"),
    )
    diff_cols = [f"max_{name}_diff" for name in MEASURES]
    report = report.withColumns(
        {c: when(col(c) > ABSOLUTE_TOLERANCE, col(c)).otherwise(0) for c in diff_cols}
    )
    passed = (
        expr("batch_only + stream_only + rating_mismatches = 0")
        & _is_within_tolerance()
    )
    return report.withColumn("result", verdict(passed))


def find_rollup_discrepancies(
    stored_sums: DataFrame, expected_sums: DataFrame
) -> DataFrame:
    """Return one row per customer and measure where `stored_sums` differs from `expected_sums`."""

    def to_rollup(sums: DataFrame) -> DataFrame:
        return rollup_from_sums(sums.withColumn("revenue", round_to_cents("revenue")))

    def build_pair(name: str) -> Column:
        values = (
            col(f"{side}.{name}").cast("double").alias(side)
            for side in ("stored_value", "true_value")
        )
        return struct(lit(name).alias("measure"), *values)

    sides = {
        "stored_value": to_rollup(stored_sums),
        "true_value": to_rollup(expected_sums),
    }
    change_sql = "CASE 0 WHEN stored_value.rows THEN 'inserted' WHEN true_value.rows THEN 'deleted' ELSE 'updated' END"
    measures = _pivot_by_system(
        union_rollups(**sides), ["customer_id"], list(sides)
    ).select(
        "customer_id",
        explode(array(*map(build_pair, MEASURES))).alias("pair"),
        expr(change_sql).alias("change_type"),
    )
    return measures.select("customer_id", "pair.*", "change_type").where(
        _is_mismatch(*map(col, sides))
    )


def summarize_discrepancies(discrepancies: DataFrame) -> DataFrame:
    """Return one row with the discrepancy count, max difference per measure (nulls as 0) and pass/fail result."""
    abs_diff = F.abs(null_to_zero("stored_value") - null_to_zero("true_value"))
    diffs_by_measure = {
        name: when(col("measure") == name, abs_diff) for name in MEASURES
    }
    max_diffs = (
        null_to_zero(F.max(diff)).alias(f"max_{name}_diff")
        for name, diff in diffs_by_measure.items()
    )
    return discrepancies.agg(
        count("*").alias("damaged_values"),
        *max_diffs,
        verdict(count("*") == 0).alias("result"),
    )


def check_pass_conditions(
    batch: DataFrame, stream: DataFrame, lag: DataFrame
) -> DataFrame:
    """Evaluate the event pipeline's acceptance checks on the batch and stream sums and the consumer lag."""
    rollups = union_rollups(
        batch=rollup_from_sums(batch), stream=rollup_from_sums(stream)
    )
    lagging_group_count = (
        lag.where("pending_records > 0").agg(count_distinct("consumer_group")).scalar()
    )
    violations = _pivot_by_system(
        rollups, ["customer_id"], ["batch", "stream"]
    ).selectExpr(
        "count_if(batch.rows != stream.rows) AS customer_sets_equal",
        "count_if(batch.txn_count != stream.txn_count) AS txn_counts_equal",
        f"count_if(abs(batch.revenue_mean - stream.revenue_mean) > {ABSOLUTE_TOLERANCE}) AS revenue_within_tolerance",
    )
    checks = violations.withColumn("lag_zero", lagging_group_count).unpivot(
        [], None, "check_name", "violations"
    )
    return checks.selectExpr(
        "check_name",
        "IF(check_name = 'revenue_within_tolerance', 'APPROXIMATE', 'EXACT') AS kind",
        "violations",
        "violations = 0 AS held",
    )


def check_system_agreement(rollups: DataFrame, systems: Sequence[str]) -> DataFrame:
    """Return each customer's transaction count and revenue per system, and whether all systems agree."""
    first, *others = [
        struct(
            col(f"{system}.txn_count"),
            round_to_cents(f"{system}.revenue_total").alias("revenue"),
        )
        for system in systems
    ]
    measure_cols = (
        col(f"{system}.{measure}").alias(f"{system}_{suffix}")
        for system in systems
        for suffix, measure in (("count", "txn_count"), ("revenue", "revenue_total"))
    )
    all_agree = reduce(Column.__and__, (first == other for other in others))
    pivoted = _pivot_by_system(
        rollups.fillna(0, ["revenue_total"]), ["customer_id"], systems
    )
    return pivoted.select("customer_id", *measure_cols, all_agree.alias("agree"))


def compute_system_totals(rollups: DataFrame) -> DataFrame:
    """Return the customer count, transaction count and revenue of each system's rollup."""
    return rollups.groupBy(col("export_system").alias("system")).agg(
        count("*").alias("groups"),
        F.sum("txn_count").alias("records"),
        exact_sum_or_zero("revenue_total").cast("double").alias("revenue"),
    )
