"""Replay the ledger under a no-overdraft rule that refuses redemptions exceeding the balance.

Refused points stay in the account, so the replayed balance is the recorded balance plus all
previously refused points. A redemption can therefore be refused only if it takes the recorded
balance to a new negative minimum. Window functions select these candidates for replay.

The replay is sequential, with a single state value: the cumulative refused points. Skewed
accounts with too many candidates for one task are still split into slices. Replays from different
opening states converge quickly, so each slice has few possible closing states. One parallel pass
finds them, and a second evaluates them as opening states of the next slice. The actual opening
states are then resolved by sequential lookup, with further passes for any that are missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_prepend,
    array_union,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pointsmith.operators.slices import (
    SLICE_COLUMN,
    split_skewed_keys,
    apply_sliced_window,
    running_sum,
)
from pointsmith.plans.ledger.statements import LEDGER_ORDER, get_ledger_entries
from pointsmith.sources.scratch import materialize
from pointsmith.sources.tables import Location, open_source

# Consecutive opening states tried in the first pass, covering every remainder modulo a price step.
_INITIAL_OPENING_COUNT = 100

# Appending to an array copies it, so each slice is replayed in chunks of this size.
_CHUNK_SIZE = 512

_SLICE_KEY = ["customer_id", SLICE_COLUMN]


def refused_redemptions(spark: SparkSession, source: Location) -> DataFrame:
    """Return the redemptions that a no-overdraft rule would have refused, with their shortfall.

    A refused redemption leaves the balance unchanged, so a later, smaller one may still succeed.
    """
    candidates = materialize(
        _find_peak_deficits(open_source(spark, source).transactions), "new-lows"
    )
    entries = sort_array(collect_list(struct(*LEDGER_ORDER, "points", "deficit")))
    sliced = split_skewed_keys(candidates, "customer_id", LEDGER_ORDER)
    slices = materialize(
        sliced.groupBy(*_SLICE_KEY).agg(entries.alias("entries")), "slices"
    )
    openings = _resolve_openings(slices.filter(col(SLICE_COLUMN).isNotNull()))
    points = col("points")
    shortfall = col("shortfall")
    return (
        _replay_slices(slices.join(openings, _SLICE_KEY, "left").fillna(0, "opening"))
        .filter(shortfall > 0)
        .withColumn("balance_before", -points - shortfall)
        .select("transaction_id", "customer_id", points, "balance_before", shortfall)
    )


def _find_peak_deficits(transactions: DataFrame) -> DataFrame:
    """Return redemptions that raise the recorded ``deficit`` to a new maximum in their slice."""
    points = col("points")
    entries = get_ledger_entries(transactions.filter(points != 0))
    sliced = split_skewed_keys(entries, "customer_id", LEDGER_ORDER)
    preceding_window = (
        Window.partitionBy("customer_id", SLICE_COLUMN)
        .orderBy(*LEDGER_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        apply_sliced_window(
            sliced, "customer_id", LEDGER_ORDER, deficit=running_sum(-points)
        )
        .filter(col("deficit") > 0)
        .withColumn(
            "deepest", coalesce(F.max("deficit").over(preceding_window), lit(0))
        )
        .filter((points < 0) & (col("deficit") > col("deepest")))
        .drop(SLICE_COLUMN, "deepest")
    )


def _accumulate_refused_points(refused: Column, entry: Column) -> Column:
    return when(entry.deficit > refused, refused - entry.points).otherwise(refused)


def _compute_closing(opening: Column, entries: Column) -> Column:
    return aggregate(entries, opening, _accumulate_refused_points)


def _explode_with_openings(
    column: str, first: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Explode an array column, pairing each element with its ``opening`` state (exclusive scan)."""

    def append_opening(acc: Column, element: Column) -> Column:
        return concat(acc, array(step(element_at(acc, -1), element)))

    openings = aggregate(
        F.slice(column, 1, size(column) - 1), array(first), append_opening
    )
    return inline(arrays_zip(col(column).alias("part"), openings.alias("opening")))


def _replay_slices(slices: DataFrame) -> DataFrame:
    """Return each candidate with its ``shortfall``, which is positive for refused redemptions."""
    chunks_sql = f"transform(sequence(1, size(entries), {_CHUNK_SIZE}), first -> slice(entries, first, {_CHUNK_SIZE}))"
    return (
        slices.withColumn("runs", expr(chunks_sql))
        .select(
            "customer_id",
            _explode_with_openings("runs", col("opening"), _compute_closing),
        )
        .select(
            "customer_id",
            _explode_with_openings("part", col("opening"), _accumulate_refused_points),
        )
        .selectExpr("customer_id", "part.*", "part.deficit - opening AS shortfall")
    )


def _resolve_openings(slices: DataFrame) -> DataFrame:
    """Compute ``opening``, the total points refused before each slice of a skewed account."""
    empty_array = array().cast("array<long>")
    initial_openings_sql = f"sequence(entries[0].deficit, entries[0].deficit + {_INITIAL_OPENING_COUNT - 1})"
    trials = slices.select(
        *_SLICE_KEY,
        array_max("entries.deficit").alias("deepest"),
        (-array_max("entries.points")).alias("cheapest"),
        empty_array.alias("tried"),
        empty_array.alias("closings"),
        lit(0).cast("long").alias("opening"),
        array_prepend(expr(initial_openings_sql), lit(0).cast("long")).alias("wanted"),
    )
    while not trials.filter(size("wanted") > 0).isEmpty():
        trials = materialize(
            _propagate_refused_points(_try_openings(trials, slices)), "trials"
        )
    return trials.select(*_SLICE_KEY, "opening")


def _try_openings(trials: DataFrame, slices: DataFrame) -> DataFrame:
    """Replay slices from the pending opening states in ``wanted`` and record the closing states."""
    has_pending = size("wanted") > 0
    closings = transform(
        "wanted", lambda opening: _compute_closing(opening, col("entries"))
    )
    updated_columns = {
        "tried": concat("tried", "wanted"),
        "closings": concat("closings", closings),
    }
    replayed = (
        trials.filter(has_pending).join(slices, _SLICE_KEY).withColumns(updated_columns)
    )
    return trials.filter(~has_pending).unionByName(replayed.drop("entries"))


def _propagate_refused_points(trials: DataFrame) -> DataFrame:
    """Propagate refused points across each account's slices, estimating unknown closing states.

    From an account's first estimate onwards, the previous slice's possible closing states are
    queued in ``wanted``. The per-account array has one element per slice, so its size is bounded
    by the fixed limit on the number of slices.
    """

    def get_or_estimate_closing(opening: Column, trial: Column) -> Column:
        position = array_position(trial.tried, opening).cast("int")
        estimate = trial.deepest + pmod(opening - trial.deepest, trial.cheapest)
        return coalesce(get(trial.closings, position - 1), greatest(opening, estimate))

    def has_known_closing(opening: Column) -> Column:
        return array_contains("tried", opening) | (opening >= col("deepest"))

    trial_struct = struct(SLICE_COLUMN, "deepest", "cheapest", "tried", "closings")
    customer_window = Window.partitionBy("customer_id").orderBy(SLICE_COLUMN)
    candidate_openings = array_union(
        array("opening"), coalesce("closings_before", array())
    )
    pending_openings = F.filter(
        candidate_openings, lambda opening: ~has_known_closing(opening)
    )
    return (
        trials.groupBy("customer_id")
        .agg(sort_array(collect_list(trial_struct)).alias("trials"))
        .select(
            "customer_id",
            _explode_with_openings(
                "trials", lit(0).cast("long"), get_or_estimate_closing
            ),
        )
        .select("customer_id", "part.*", "opening")
        .withColumn(
            "is_certain",
            bool_and(has_known_closing(col("opening"))).over(customer_window),
        )
        .withColumn("closings_before", lag("closings").over(customer_window))
        .withColumn(
            "wanted", when(col("is_certain"), array()).otherwise(pending_openings)
        )
        .drop("is_certain", "closings_before")
    )
