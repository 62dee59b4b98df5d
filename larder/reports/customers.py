"""Customer reports: bonus ranks, bonus balances and cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.numbers import TOTAL_TYPE
from larder.operators.dedupe import first_per_key
from larder.operators.thresholds import join_highest_threshold
from larder.storage.scratch import materialize
from larder.warehouse import tables
from larder.warehouse.star import StarSchema


def _get_closed_order_totals(star: StarSchema) -> DataFrame:
    return star.order_totals.join(
        star.read(tables.DM_ORDERS).filter("order_status = 'CLOSED'"), "order_key"
    )


def assign_bonus_ranks(star: StarSchema) -> DataFrame:
    """Assign each bonus account a rank based on its user's spend on closed orders, excluding bonus payments."""
    accounts, ranks = star.read_all(tables.STG_ACCOUNTS, tables.STG_RANKS)
    user_spend = (
        _get_closed_order_totals(star)
        .groupBy("user_id")
        .agg(expr("sum(total - paid) AS spent"))
    )
    account_users = accounts.selectExpr("id AS account_id", "order_user_id AS user_id")
    account_spend = account_users.join(
        materialize(user_spend), "user_id", "left"
    ).selectExpr(
        "account_id", "user_id", f"CAST(coalesce(spent, 0) AS {TOTAL_TYPE}) AS paid_sum"
    )
    threshold_column = "min_payment_threshold"
    return join_highest_threshold(
        account_spend,
        "paid_sum",
        first_per_key(ranks, [threshold_column], "id"),
        threshold_column,
    ).selectExpr(
        "account_id",
        "user_id",
        "paid_sum",
        "id AS rank_id",
        "name AS rank_name",
        "bonus_percent",
    )


def compute_bonus_balance_history(star: StarSchema) -> DataFrame:
    """Compute each user's daily bonuses granted and spent, running balance and running minimum balance."""
    closed_orders = _get_closed_order_totals(star)
    daily_totals = closed_orders.groupBy(
        "user_id", expr("CAST(order_ts AS date) AS balance_date")
    ).agg(
        expr(f"CAST(sum(granted) AS {TOTAL_TYPE}) AS granted"),
        expr(f"CAST(sum(paid) AS {TOTAL_TYPE}) AS spent"),
    )
    # Each window partition has one row per day, regardless of the user's order volume.
    user_window = "(PARTITION BY user_id ORDER BY balance_date)"
    balances = daily_totals.selectExpr(
        "*", f"CAST(sum(granted - spent) OVER {user_window} AS {TOTAL_TYPE}) AS balance"
    )
    return balances.selectExpr(
        "*", f"min(balance) OVER {user_window} AS lowest_balance"
    )


def compute_user_cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention, with users assigned to cohorts by the month of their first closed order."""
    closed_orders = star.read(tables.DM_ORDERS).filter("order_status = 'CLOSED'")
    # Aggregate first so that every window partition below has one row per month.
    user_months = closed_orders.groupBy("user_id", "order_month").agg(
        expr("count(*) AS orders")
    )
    user_cohorts = user_months.selectExpr(
        "*", "min(order_month) OVER (PARTITION BY user_id) AS cohort_month"
    )
    months_since_sql = "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)"
    cohort_activity = user_cohorts.groupBy(
        "cohort_month", expr(f"{months_since_sql} AS months_since")
    ).agg(expr("count(*) AS active_users"), expr("sum(orders) AS order_count"))
    with_cohort_size = cohort_activity.selectExpr(
        "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return with_cohort_size.selectExpr("*", "active_users / cohort_size AS retention")
