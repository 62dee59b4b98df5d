"""Data marts for daily restaurant settlements and monthly courier payouts.

Amounts keep full precision until they are rounded once, to cents. A refresh recomputes only the restaurant-days
and courier-months that have new facts or changed orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, lit

from larder.functions.numbers import MONEY_TYPE, RATING_TYPE, TOTAL_TYPE
from larder.operators.constraints import filter_valid_rows
from larder.operators.joins import union_all
from larder.operators.merge import upsert
from larder.operators.sieve import semi_join, prefilter_by_keys
from larder.storage.schema import Table
from larder.storage.scratch import stash
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput, Rejects
from larder.warehouse.load import Load, RunContext
from larder.warehouse.periods import build_period_filter, collect_distinct_periods
from larder.warehouse.settings import PayTier, Tariff

# SQL expression for the first day of a row's reporting month, by mart.
MONTH_EXPR_BY_MART = {
    tables.SETTLEMENT: "trunc(settlement_date, 'month')",
    tables.COURIER_LEDGER: "make_date(settlement_year, settlement_month, 1)",
}
# Order header columns required by the settlement mart.
SETTLEMENT_INPUT_COLUMNS = (
    "order_key",
    "restaurant_id",
    "restaurant_version",
    "order_ts",
    "order_status",
)
# Delivery fact columns required by the courier ledger.
LEDGER_INPUT_COLUMNS = (
    "order_key",
    "courier_id",
    "courier_version",
    "order_month",
    "tip_sum",
    "rate",
)


def order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales into each order's `total` and its bonuses `paid` and `granted`."""
    return sales.groupBy("order_key").agg(
        expr("sum(total_sum) AS total"),
        expr("sum(bonus_payment) AS paid"),
        expr("sum(bonus_grant) AS granted"),
    )


def settlement(
    orders: DataFrame, totals: DataFrame, restaurants: DataFrame, tariff: Tariff
) -> DataFrame:
    """Aggregate closed orders by restaurant and day, without validation. A renamed restaurant keeps one row per day."""
    closed_orders = orders.filter("order_status = 'CLOSED'").join(totals, "order_key")
    daily_totals = closed_orders.groupBy(
        "restaurant_id", expr("CAST(order_ts AS date) AS settlement_date")
    ).agg(
        expr("max(restaurant_version) AS version_no"),
        expr("count(*) AS orders_count"),
        *(
            expr(f"CAST(sum({name}) AS {TOTAL_TYPE}) AS {name}")
            for name in ("total", "paid", "granted")
        ),
    )
    fee_sql = f"total * {tariff.fee_share:f}"
    return daily_totals.join(restaurants, ["restaurant_id", "version_no"]).selectExpr(
        "restaurant_id",
        "settlement_date",
        "restaurant_name",
        "CAST(orders_count AS int) AS orders_count",
        "total AS orders_total_sum",
        "paid AS orders_bonus_payment_sum",
        "granted AS orders_bonus_granted_sum",
        f"CAST({fee_sql} AS {TOTAL_TYPE}) AS order_processing_fee",
        f"CAST(total - {fee_sql} - paid AS {TOTAL_TYPE}) AS restaurant_reward_sum",
    )


def delivered_orders(order_deliveries: DataFrame, totals: DataFrame) -> DataFrame:
    """Join deliveries to order totals. Couriers are paid for any order with sales, regardless of its status."""
    return order_deliveries.join(
        totals.selectExpr("order_key", "total AS order_total"), "order_key"
    )


def compute_pay_tier(
    tariff: Tariff, total: str = "sum(rate)", count: str = "count(rate)"
) -> Column:
    """Return the 1-based pay tier for the mean rating, `total` / `count`.

    Compares sums instead of the mean, because division could round it up to a tier threshold.
    """
    threshold_exprs = (
        f"if({total} >= {tier.min_rating:f} * {count}, 1, 0)"
        for tier in tariff.tiers[1:]
    )
    return expr(" + ".join(["1", *threshold_exprs]))


def compute_mean_rating(total: str = "sum(rate)", count: str = "count(rate)") -> Column:
    """Return the mean rating, rounded once. `avg` would first round it to six decimal places."""
    return expr(f"CAST({total} / {count} AS {RATING_TYPE})")


def order_pay(tier: PayTier) -> str:
    """Return SQL for the unrounded courier pay on an `order_total` in the given tier."""
    return f"greatest(order_total * {tier.share:f}, {tier.minimum:f})"


def courier_ledger(
    deliveries: DataFrame, couriers: DataFrame, tariff: Tariff
) -> DataFrame:
    """Aggregate the output of `delivered_orders` by courier and month, without validation.

    The tier depends on the whole month. Summing the pay for every tier and selecting one afterwards
    needs only one aggregation, whereas a window would sort a busy courier's month in a single task.
    """
    pay_by_tier = ", ".join(
        f"CAST(sum({order_pay(tier)}) AS decimal(32,6))" for tier in tariff.tiers
    )
    monthly_totals = deliveries.groupBy("courier_id", "order_month").agg(
        expr("max(courier_version) AS version_no"),
        expr("count(*) AS orders_count"),
        expr(f"CAST(sum(order_total) AS {TOTAL_TYPE}) AS total"),
        expr(f"CAST(sum(tip_sum) AS {TOTAL_TYPE}) AS tips"),
        compute_mean_rating().alias("rate_avg"),
        element_at(expr(f"array({pay_by_tier})"), compute_pay_tier(tariff)).alias(
            "pay"
        ),
    )
    return monthly_totals.join(couriers, ["courier_id", "version_no"]).selectExpr(
        "courier_id",
        "year(order_month) AS settlement_year",
        "month(order_month) AS settlement_month",
        "courier_name",
        "CAST(orders_count AS int) AS orders_count",
        "total AS orders_total_sum",
        "rate_avg",
        f"CAST(total * {tariff.fee_share:f} AS {TOTAL_TYPE}) AS order_processing_fee",
        f"CAST(pay AS {TOTAL_TYPE}) AS courier_order_sum",
        "tips AS courier_tips_sum",
        f"CAST(pay + tips * {tariff.tip_share:f} AS {TOTAL_TYPE}) AS courier_reward_sum",
    )


def build_mart_rules(mart: Table) -> dict[str, str]:
    """Build a mart's validation rules. Failing rows are quarantined, never clamped or truncated."""
    amount_cols = [
        name for name, data_type in mart.columns.items() if data_type == MONEY_TYPE
    ]
    overflow_sql = " OR ".join(
        f"try_cast({name} AS {MONEY_TYPE}) IS NULL" for name in amount_cols
    )
    return dict(mart.checks) | {"amount_overflow": overflow_sql}


def refresh_mart(mart: Table, stored: DataFrame, computed: DataFrame) -> LoadOutput:
    """Upsert the valid `computed` rows. Unmatched `stored` rows keep their values and are marked stale."""
    key = list(mart.key)
    rules = build_mart_rules(mart)
    computed = stash(computed)
    fresh = mart.conform(
        filter_valid_rows(computed, rules).selectExpr("*", "false AS is_stale")
    )
    stale = stored.join(fresh, key, "left_anti").withColumn("is_stale", lit(True))
    return LoadOutput(
        upsert(stored, fresh.unionByName(stale), key), [Rejects(computed, rules, key)]
    )


def _get_affected_periods(
    run: RunContext, period_sql: str, *inputs: Table
) -> list[date] | None:
    """Return the days or months with new rows, or None if all periods must be recomputed."""
    if run.is_first or run.settings.full_refresh:
        return None
    periods = union_all(
        run.new(table).selectExpr(f"{period_sql} AS period") for table in inputs
    )
    return collect_distinct_periods(periods, col("period"))


def load_settlement(run: RunContext) -> LoadOutput:
    order_day_sql = "CAST(order_ts AS date)"
    days = _get_affected_periods(run, order_day_sql, tables.FCT_SALES, tables.DM_ORDERS)
    months = days and [day.replace(day=1) for day in days]
    period_filter = f"{build_period_filter('order_month', months)} AND {build_period_filter(order_day_sql, days)}"
    orders, sales = (
        run.all(table).filter(period_filter)
        for table in (tables.DM_ORDERS, tables.FCT_SALES)
    )
    stored = run.all(tables.SETTLEMENT).filter(
        build_period_filter("settlement_date", days)
    )
    if days is not None:
        key = list(tables.SETTLEMENT.key)
        settlement_date_sql = f"{order_day_sql} AS settlement_date"
        with_new_sales = semi_join(
            orders, run.new(tables.FCT_SALES).select("order_key")
        )
        affected_keys = stash(
            with_new_sales.unionByName(run.new(tables.DM_ORDERS))
            .selectExpr("restaurant_id", settlement_date_sql)
            .distinct()
        )
        orders = stash(
            orders.selectExpr(*SETTLEMENT_INPUT_COLUMNS, settlement_date_sql).join(
                affected_keys, key, "left_semi"
            )
        )
        sales, _ = prefilter_by_keys(sales, orders.select("order_key"))
        stored = stored.join(affected_keys, key, "left_semi")
    computed = settlement(
        orders, order_totals(sales), run.all(tables.DM_RESTAURANTS), run.settings.tariff
    )
    return refresh_mart(tables.SETTLEMENT, stored, computed)


def load_courier_ledger(run: RunContext) -> LoadOutput:
    fact_tables = (tables.FCT_SALES, tables.FCT_DELIVERIES)
    months = _get_affected_periods(run, "order_month", *fact_tables)
    sales, deliveries = (
        run.all(table).filter(build_period_filter("order_month", months))
        for table in fact_tables
    )
    stored = run.all(tables.COURIER_LEDGER)
    if months is not None:
        key = ["courier_id", "order_month"]
        with_new_sales = semi_join(
            deliveries, run.new(tables.FCT_SALES).select("order_key")
        )
        affected_keys = stash(
            with_new_sales.unionByName(run.new(tables.FCT_DELIVERIES))
            .select(*key)
            .distinct()
        )
        deliveries = stash(
            semi_join(deliveries.select(*LEDGER_INPUT_COLUMNS), affected_keys)
        )
        sales, _ = prefilter_by_keys(sales, deliveries.select("order_key"))
        with_month = stored.withColumn(
            "order_month", expr(MONTH_EXPR_BY_MART[tables.COURIER_LEDGER])
        )
        stored = with_month.join(affected_keys, key, "left_semi").drop("order_month")
    payable_deliveries = delivered_orders(deliveries, stash(order_totals(sales)))
    computed = courier_ledger(
        payable_deliveries, run.all(tables.DM_COURIERS), run.settings.tariff
    )
    return refresh_mart(tables.COURIER_LEDGER, stored, computed)


SETTLEMENT = Load(
    "mart_settlement",
    tables.SETTLEMENT,
    load_settlement,
    reads=(tables.FCT_SALES, tables.DM_ORDERS),
    looks_up=(tables.DM_RESTAURANTS,),
)
COURIER_LEDGER = Load(
    "mart_courier_ledger",
    tables.COURIER_LEDGER,
    load_courier_ledger,
    reads=(tables.FCT_SALES, tables.FCT_DELIVERIES),
    looks_up=(tables.DM_COURIERS,),
)

LOADS = (SETTLEMENT, COURIER_LEDGER)
