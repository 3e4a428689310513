"""Post-load audits that summarize rejected and pending rows and reconcile marts against fact tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    split,
)

from tiffin.functions.calendar import previous_month, in_time_range
from tiffin.functions.money import round_to_cents, total
from tiffin.operators.merge import union_by_name
from tiffin.plans import marts, tables
from tiffin.plans.runs import DEFAULT_RUN_TIME, run_month_end
from tiffin.plans.tables import open_layers
from tiffin.plans.views import open_views
from tiffin.session import new_workspace
from tiffin.storage import Table


def held_back(table: Table) -> DataFrame:
    """Return a table's rejected and pending records, with one row per violated rule or missing parent."""
    rejected = table.rejected().selectExpr("'rejected' AS outcome", "reason AS causes")
    pending = table.pending().selectExpr(
        "'pending' AS outcome", "waiting_for AS causes"
    )
    cause = explode(split("causes", ",")).alias("cause")
    return union_by_name([rejected, pending]).select(
        lit(table.spec.name).alias("job"), "outcome", cause
    )


def compute_control_totals(facts: DataFrame, mart: Table, period: date) -> DataFrame:
    """Reconcile a period's facts against its paid and rejected payouts, returning one row of totals.

    ``facts`` must have ``payee`` and ``amount`` columns. Amounts are rounded per payee to match the mart.
    """
    record_schema = "orders_count bigint, orders_total_sum decimal(38,2)"
    sources = {
        "fact": facts.groupBy("payee").agg(
            count("*").alias("orders_count"),
            round_to_cents(F.sum("amount")).alias("orders_total_sum"),
        ),
        "paid": mart.read(period=period),
        "rejected": mart.rejected(period).select(
            inline(array(from_json("record", record_schema)))
        ),
    }
    combined_df = union_by_name(
        df.select(
            col("orders_count").alias(f"{source}_rows"),
            col("orders_total_sum").alias(f"{source}_sum"),
        )
        for source, df in sources.items()
    )
    totals = [total(f"{source}_rows").alias(f"{source}_rows") for source in sources]
    totals += [
        round_to_cents(total(f"{source}_sum")).alias(f"{source}_sum")
        for source in sources
    ]
    is_balanced = expr(
        "fact_rows = paid_rows + rejected_rows AND fact_sum = paid_sum + rejected_sum"
    )
    return combined_df.agg(*totals).withColumn("balanced", is_balanced)


def quarantine_summary(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Count rejected and pending rows by table and cause, to help prioritize upstream fixes."""
    layers = open_layers(
        spark, root or _load_fresh_warehouse(spark, source_dir, DEFAULT_RUN_TIME)
    )
    existing_tables = [table for layer in layers for table in layer.tables()]
    quarantined_df = union_by_name(
        map(held_back, existing_tables or [layers.staging.table(tables.STG_EVENTS)])
    )
    return quarantined_df.groupBy("job", "outcome", "cause").agg(
        count("*").alias("row_count")
    )


def payout_control_totals(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Check that every fact in the period settled at ``as_of`` was either paid or quarantined.

    If facts are loaded after their period was settled, the mart no longer balances and must be rerun.
    """
    root = root or _load_fresh_warehouse(spark, source_dir, as_of)
    views = open_views(spark, source_dir, root)
    mart_layer = open_layers(spark, root).marts
    month_bounds = previous_month(as_of)
    deliveries = views.deliveries().filter(
        in_time_range(col("delivery_ts"), *month_bounds)
    )
    sales = views.closed_sales().filter(
        marts.in_period("order_ts", views.settled_until(as_of), as_of)
    )
    reports = {
        "courier": compute_control_totals(
            deliveries.selectExpr("courier_key AS payee", "order_sum AS amount"),
            mart_layer.table(tables.COURIER_LEDGER),
            month_bounds[0].date(),
        ),
        "restaurant": compute_control_totals(
            sales.selectExpr("restaurant_key AS payee", "total_sum AS amount"),
            mart_layer.table(tables.RESTAURANT_SETTLEMENT),
            as_of.date(),
        ),
    }
    return union_by_name(
        report.select(lit(payee_type).alias("payee_type"), "*")
        for payee_type, report in reports.items()
    )


def _load_fresh_warehouse(spark: SparkSession, source_dir: str, as_of: datetime) -> str:
    """Load the feeds into a new warehouse and return its root. Used when an audit is given no root."""
    root = new_workspace(spark)
    run_month_end(spark, source_dir, root, as_of=as_of)
    return root
