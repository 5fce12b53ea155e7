"""Point-in-time customer profiles, each built only from transactions dated up to its as-of date.

The transaction log is read and joined once for all dates. Each transaction is assigned to the first
as-of date on or after its own date, and to any others whose windows include it. These are the
customer's *active* dates, and lifetime metrics are running totals over them. Between active dates
only time-dependent values change, so those rows are forward-filled from the previous active row.

Profiles are wide and mostly zeros, so they are many times larger in memory than in a file or a
shuffle. Partition counts for aggregating and sorting them are therefore based on rows, not bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from pointsmith.clock import (
    MAX_WINDOW_DAYS,
    PERIOD_END,
    PERIOD_START,
    RECENT_DAYS,
    WINDOW_DAYS,
    month_ends,
    window_start,
)
from pointsmith.functions.measures import sum_where
from pointsmith.functions.timestamps import age_in_days
from pointsmith.operators.joins import colocate_facts
from pointsmith.operators.products import with_products
from pointsmith.operators.ranking import most_frequent
from pointsmith.operators.sizing import compute_bounded_partitions, estimate_key_sizes
from pointsmith.plans.profile.facts import (
    ACTIVITY_MEASURES,
    build_activity_facts,
    build_usage_facts,
)
from pointsmith.plans.profile.metrics import (
    NO_PERIOD,
    DEFAULT_OPTIONS,
    habit_metrics,
    profile_columns,
    summary_metrics,
    windowed_sums,
)
from pointsmith.plans.profile.snapshots import AS_OF_DATE
from pointsmith.sources.scratch import materialize
from pointsmith.sources.store import open_store
from pointsmith.sources.tables import Location, Source, open_source
from pointsmith.sources.transactions import filter_by_date, filter_identified

HISTORY_TABLE = "profile_history"
CHANGES_TABLE = "profile_changes"

# Attributes synced to the CRM.
TRACKED_ATTRIBUTES = (
    "tx_life",
    "tx_d28",
    "points_balance",
    "top_product_d28",
    "top_weekday_d28",
    "top_period_d28",
)


def profile_month_end_backfill(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    first_date: date = PERIOD_START,
    last_date: date = PERIOD_END.date(),
    time_of_day: time = PERIOD_END.time(),
    rebuild: bool = False,
    dates_per_commit: int = 12,
) -> DataFrame:
    """Backfill a profile snapshot for every month end from ``first_date`` to ``last_date``.

    Snapshots are committed in batches, and a restart builds only the missing ones.
    ``rebuild`` overwrites the snapshots in the range and leaves all others unchanged.
    """
    requested_dates = month_ends(first_date, last_date)
    if not requested_dates:
        raise ValueError(f"There is no month end from {first_date} to {last_date}.")
    store = open_store(spark, output_dir, HISTORY_TABLE)
    completed_dates = set() if rebuild else set(store.partitions(HISTORY_TABLE))
    pending_dates = [
        day for day in requested_dates if day.isoformat() not in completed_dates
    ]

    if pending_dates:
        tables = open_source(spark, source)
        as_of_times = [datetime.combine(day, time_of_day) for day in pending_dates]
        customers = tables.customers.select("customer_id", "registered_day").hint(
            "merge"
        )
        active_profiles = _build_active_profiles(tables, as_of_times).join(
            customers, "customer_id", "left"
        )
        active_profiles = materialize(active_profiles, "active-profiles")
        customer_count = active_profiles.filter(col("superseded_on").isNull()).count()
        num_partitions = compute_bounded_partitions(
            spark, customer_count * len(pending_dates)
        )
        by_customer = active_profiles.repartition(num_partitions, "customer_id")
        tenure = age_in_days("registered_day", as_of_times[0], col(AS_OF_DATE))
        columns = profile_columns(tenure, DEFAULT_OPTIONS)
        for start in range(0, len(pending_dates), dates_per_commit):
            batch_dates = pending_dates[start : start + dates_per_commit]
            profiles = _forward_fill_profiles(batch_dates, by_customer).select(
                AS_OF_DATE, *columns
            )
            with store.commit() as commit:
                commit.replace_partitions(
                    HISTORY_TABLE, profiles, AS_OF_DATE, batch_dates
                )
    return store.read(HISTORY_TABLE).filter(
        col(AS_OF_DATE).between(first_date, last_date)
    )


def profile_snapshot_changes(
    spark: SparkSession,
    source: Location,
    *,
    output_dir: str | None = None,
    as_of: datetime = PERIOD_END,
    days_back: int = 7,
) -> DataFrame:
    """Export the tracked attributes that changed in each profile, for an incremental CRM sync.

    Customers who are new since the earlier snapshot get a row for every attribute. The export is
    partitioned by as-of date, and a rerun overwrites that date's partition.
    """
    if days_back < 1:
        raise ValueError("days_back must be at least 1.")
    as_of_times = [as_of - timedelta(days=days_back), as_of]
    active_profiles = filter_identified(
        _build_active_profiles(open_source(spark, source), as_of_times)
    )
    profiles = _forward_fill_profiles(
        [ts.date() for ts in as_of_times], active_profiles
    )

    is_current = col(AS_OF_DATE) == as_of.date()

    def build_change_struct(attribute: str) -> Column:
        return struct(
            lit(attribute).alias("attribute"),
            F.max(when(~is_current, col(attribute))).cast("string").alias("old_value"),
            F.max(when(is_current, col(attribute))).cast("string").alias("new_value"),
        )

    changes = (
        profiles.groupBy("customer_id")
        .agg(
            array(*map(build_change_struct, TRACKED_ATTRIBUTES)).alias("attributes"),
            bool_and(is_current).alias("is_new"),
        )
        .select("customer_id", inline("attributes"), "is_new")
        .filter(col("is_new") | ~col("old_value").eqNullSafe(col("new_value")))
        .withColumn(AS_OF_DATE, lit(as_of.date()))
    )
    store = open_store(spark, output_dir, CHANGES_TABLE)
    with store.commit() as commit:
        commit.replace_partitions(CHANGES_TABLE, changes, AS_OF_DATE, [as_of.date()])
    return store.read(CHANGES_TABLE).filter(is_current).drop(AS_OF_DATE)


def _build_active_profiles(
    tables: Source, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Build each customer's profile for their active dates among ``as_of_times`` (ascending).

    ``superseded_on`` is the customer's next active date, and ``first_product`` is the fallback top
    product for a window with no activity.
    """
    key_sizes = estimate_key_sizes(tables.transactions, "customer_id")
    transactions = filter_by_date(tables.transactions, last=as_of_times[-1].date())
    activity = build_activity_facts(
        transactions, window_start(as_of_times[0], RECENT_DAYS)
    )
    usage = build_usage_facts(
        with_products(filter_identified(transactions), tables.lines, tables.products)
    )
    summaries = (
        _explode_active_dates(
            colocate_facts(activity, "customer_id", ACTIVITY_MEASURES, key_sizes),
            as_of_times,
        )
        .groupBy("customer_id", AS_OF_DATE)
        .agg(
            *summary_metrics(),
            *habit_metrics(DEFAULT_OPTIONS),
            *(sum_where(col("is_new"), name).alias(name) for name in ACTIVITY_MEASURES),
        )
    )
    top_products = _get_top_products_by_date(
        _explode_active_dates(_collect_usage_by_customer(usage), as_of_times)
    )
    join_keys = ["customer_id", AS_OF_DATE]
    num_partitions = compute_bounded_partitions(
        tables.spark, key_sizes.total * _max_date_fanout(as_of_times)
    )
    profiles = (
        summaries.repartition(num_partitions, *join_keys)
        .join(
            top_products.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
            "left",
        )
        .repartition(num_partitions, "customer_id")
    )

    customer_window = Window.partitionBy("customer_id").orderBy(AS_OF_DATE)
    totals = {name: F.sum(name).over(customer_window) for name in ACTIVITY_MEASURES}
    return profiles.withColumns(
        {
            "tx_life": totals["transactions"],
            "points_in_life": totals["points_in"],
            "points_out_life": totals["points_out"],
            "points_balance": when(
                totals["scored"] > 0, totals["points_in"] + totals["points_out"]
            ),
            # Lifetime counts never decrease, so the highest count so far gives the top product.
            "top_product_life": F.min("best_standing").over(customer_window)[
                "product_name"
            ],
            "first_product": F.min("first_in_tie_order").over(customer_window)[
                "product_name"
            ],
            "superseded_on": lead(AS_OF_DATE).over(customer_window),
        }
    )


def _max_date_fanout(as_of_times: Sequence[datetime]) -> int:
    """Return the maximum number of as-of dates that one transaction can be assigned to."""
    windows = [(window_start(ts, MAX_WINDOW_DAYS), ts.date()) for ts in as_of_times]
    return max(sum(start <= day <= end for start, end in windows) for _, day in windows)


def _collect_usage_by_customer(usage: DataFrame) -> DataFrame:
    """Colocate usage facts using their own key sizes, as a few transactions can hold most lines."""
    materialized = materialize(usage.drop("category"), "usage")
    return colocate_facts(
        materialized,
        "customer_id",
        ["uses"],
        estimate_key_sizes(materialized, "customer_id"),
    )


def _explode_active_dates(
    facts: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Explode each fact to one row per active date, with its age. ``is_new`` flags the first."""

    def get_bucket_index(boundaries: Iterable[date]) -> Column:
        return (
            expr(
                " + ".join(
                    f"int(created_day >= DATE '{boundary}')" for boundary in boundaries
                )
            )
            + 1
        )

    dates = [ts.date() for ts in as_of_times]
    start_index = get_bucket_index(day + timedelta(days=1) for day in dates)
    end_index = get_bucket_index(
        window_start(ts, MAX_WINDOW_DAYS) for ts in as_of_times
    )
    num_dates = greatest(end_index - start_index, lit(1))
    active_dates = F.slice(lit(dates), start_index, num_dates)
    return facts.select(
        "*", posexplode(active_dates).alias("repeat", AS_OF_DATE)
    ).withColumns(
        {
            "is_new": col("repeat") == 0,
            "age_days": age_in_days("created_day", as_of_times[0], col(AS_OF_DATE)),
        }
    )


def _get_top_products_by_date(usage: DataFrame) -> DataFrame:
    """Return the top products per customer and active date, among those assigned to that date."""
    product_window = Window.partitionBy("customer_id", "product_name").orderBy(
        AS_OF_DATE
    )
    top_product_aggs = (
        most_frequent(f"uses_d{days}", ["product_name"], "product_name").alias(
            f"leader_d{days}"
        )
        for days in WINDOW_DAYS
    )
    return (
        usage.groupBy("customer_id", AS_OF_DATE, "product_name")
        .agg(
            *windowed_sums("uses", "uses"),
            sum_where(col("is_new"), "uses").alias("new_uses"),
        )
        .withColumn("uses_life", F.sum("new_uses").over(product_window))
        .groupBy("customer_id", AS_OF_DATE)
        .agg(
            F.min(struct(-col("uses_life"), "product_name")).alias("best_standing"),
            F.min(struct("product_name")).alias("first_in_tie_order"),
            *top_product_aggs,
        )
    )


def _forward_fill_profiles(
    dates: Sequence[date], active_profiles: DataFrame
) -> DataFrame:
    """Forward-fill each active profile across ``dates`` until it is superseded."""
    day = col("day")
    idle_days = datediff("day", AS_OF_DATE)
    idle_values = {
        **{
            f"{name}_d{n}": 0
            for name in ("tx", "points_in", "points_out")
            for n in WINDOW_DAYS
        },
        "days_since_last": col("days_since_last") + idle_days,
        "top_weekday_d28": DEFAULT_OPTIONS.no_weekday,
        "top_period_d28": NO_PERIOD,
        AS_OF_DATE: day,
    }
    filled_columns = {
        name: when(idle_days > 0, value).otherwise(col(name))
        for name, value in idle_values.items()
    }
    top_product_columns = {
        f"top_product_d{days}": expr(
            f"if(tx_d{days} > 0, leader_d{days}, first_product)"
        )
        for days in WINDOW_DAYS
    }
    return (
        active_profiles.withColumn("day", explode(lit(list(dates))))
        .filter((idle_days >= 0) & coalesce(day < col("superseded_on"), lit(True)))
        .withColumns(filled_columns)
        .withColumns(top_product_columns)
    )
