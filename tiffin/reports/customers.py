"""Customer reports: distinct counts, cohort retention, bonus balances and duplicate accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    nullif,
    when,
    xxhash64,
)

from tiffin.functions.calendar import month_start
from tiffin.functions.money import round_to_cents, total
from tiffin.operators.brackets import with_bracket
from tiffin.operators.components import connected_components
from tiffin.operators.constraints import passes_all_rules
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import last_per_key, union_by_name
from tiffin.operators.running import running_sum
from tiffin.plans import model, staging
from tiffin.plans.tables import STG_USERS, open_layers
from tiffin.plans.views import open_views
from tiffin.session import materialize
from tiffin.sources.feeds import Feeds
from tiffin.storage import TableSpec

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches",
    "restaurant_key string, month_start date, sketch binary",
    key=("restaurant_key", "month_start"),
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB. Small groups use far less space.
_SKETCH_BITS = 14


def compute_running_balances(payment_lines: DataFrame) -> DataFrame:
    """Compute each user's bonus balance after each transaction and flag overdrafts."""
    events = (
        payment_lines.filter("user_id IS NOT NULL")
        .groupBy("event_id", "user_id", "event_ts")
        .agg(
            round_to_cents(total("bonus_grant")).alias("granted"),
            round_to_cents(total("bonus_payment")).alias("spent"),
        )
    )
    spent = col("spent")
    delta = col("granted") - col("spent")
    balances = running_sum(
        events, ["user_id"], ["event_ts", "event_id"], delta, "balance"
    )
    return balances.withColumn(
        "overdrawn", (spent > 0) & (spent > col("balance") - delta)
    )


def assign_member_ranks(
    members: DataFrame, ranks: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Return each member's total paid (net of bonus payments), loyalty rank and next rank threshold."""
    payments = payment_lines.groupBy(col("user_id").alias("order_user_id")).agg(
        (total("total_sum") - total("bonus_payment")).alias("paid")
    )
    member_totals = lookup_join(members, payments, ["order_user_id"], "left").select(
        col("source_id").alias("member_id"),
        "order_user_id",
        round_to_cents(coalesce("paid", lit(0))).alias("paid"),
    )
    rank_lookup = ranks.withColumnsRenamed(
        {"id": "rank_id", "min_payment_threshold": "threshold"}
    )
    # Cast both sides to a common type: comparing with a decimal(38,2) would round thresholds to two places.
    common_type = "decimal(38,5)"
    thresholds = rank_lookup.select(col("threshold").cast(common_type))
    ranked = with_bracket(
        member_totals.withColumn("reached", col("paid").cast(common_type)),
        "reached",
        thresholds,
    )
    ranked = ranked.withColumn(
        "next_threshold", col("next_threshold").cast("decimal(19,5)")
    )
    return lookup_join(
        ranked,
        last_per_key(rank_lookup, ["threshold"], ["rank_id"]),
        ["threshold"],
        "left",
    ).select(
        "member_id",
        "order_user_id",
        "paid",
        "rank_id",
        "rank_name",
        "bonus_percent",
        "next_threshold",
    )


def compute_cohort_retention(customer_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month.

    Both windows run over one row per month, so high-volume users and large cohorts do not skew them.
    """
    monthly_orders = customer_orders.groupBy(
        "user_key", month_start(col("order_date")).alias("month")
    ).count()
    cohorts = (
        monthly_orders.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_key"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("customers"), F.sum("count").alias("order_count"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
    )
    return cohorts.withColumn("retention", col("customers") / col("cohort_size"))


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Cluster users that are connected by shared logins, directly or transitively.

    Each user is linked only to the login's minimum user ID, so the edge count is linear rather than quadratic.
    """
    user_logins = materialize(users.select("user_id", "user_login").distinct())
    anchors = (
        user_logins.dropna().groupBy("user_login").agg(F.min("user_id").alias("anchor"))
    )
    components = connected_components(
        lookup_join(user_logins, anchors, ["user_login"]).select("user_id", "anchor")
    )

    # Attribute each login to its minimum user ID so that it is counted only once.
    user_attributes = [
        user_logins.select("user_id"),
        anchors.selectExpr("anchor AS user_id", "true AS anchors_login"),
        components.withColumnRenamed("node", "user_id"),
    ]
    members = materialize(
        union_by_name(user_attributes)
        .groupBy("user_id")
        .agg(
            coalesce(F.min("root"), "user_id").alias("cluster_id"),
            count("anchors_login").alias("logins"),
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), F.sum("logins").alias("login_count")
    )
    return lookup_join(members.drop("logins"), clusters, ["cluster_id"])


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct users per restaurant and month."""
    order_users = orders.select(
        col("restaurant.id").alias("restaurant_key"),
        month_start(col("order_date")).alias("month_start"),
        col("order_user.id").alias("user_key"),
    ).dropna()
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_key"), _SKETCH_BITS)
    return order_users.groupBy("restaurant_key", "month_start").agg(
        sketch.alias("sketch")
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by restaurant and month, by each alone, and overall."""
    grain_labels = (
        when(grouping("restaurant_key") == 0, "restaurant"),
        when(grouping("month_start") == 0, "month"),
    )
    grain = coalesce(nullif(concat_ws("_", *grain_labels), lit("")), lit("all"))
    estimates = sketches.cube("restaurant_key", "month_start").agg(
        grain.alias("grain"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
    return estimates.select("grain", "restaurant_key", "month_start", "customers")


def bonus_balances(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild each user's running bonus balance and flag overdrafts."""
    return compute_running_balances(open_views(spark, source_dir, root).payment_lines())


def loyalty_member_ranks(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each loyalty member a rank based on their total payments."""
    views = open_views(spark, source_dir, root)
    return assign_member_ranks(
        views.staged(staging.MEMBERS),
        views.staged(staging.RANKS),
        views.payment_lines(),
    )


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly customer retention by first-order cohort."""
    return compute_cohort_retention(open_views(spark, source_dir).customer_orders())


def account_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts by the logins in all their valid versions, to resolve login conflicts."""
    user_records = staging.USERS.typed(Feeds(spark, source_dir)["user_export"])
    return cluster_accounts(
        model.user_rows(user_records.filter(passes_all_rules(STG_USERS.rules)))
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Store one customer sketch per restaurant and month, then estimate distinct counts at every grain."""
    sketch_table = open_layers(spark, root).marts.table(CUSTOMER_SKETCHES)
    sketch_table.replace(customer_sketches(Feeds(spark, source_dir)["order_docs"]))
    return estimate_distinct_customers(sketch_table.read())
