"""Parallel earliest-deadline-first (EDF) scheduling for any number of blocks.

A block never waits for a lower-priority one. The blocks up to a given rank therefore fill exactly
the slots at which their own queue is non-empty, and a running sum over releases and slots
identifies those slots. Each pass uses this to partition the ranks and slots into independent
bands. Passes repeat until each band is small enough to be scheduled within a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import bind
from shelfcast.llm.runtime import checkpoint_to_parquet
from shelfcast.operators.ordering import with_row_index

# These affect only the query plan, not the result: sub-bands per band in each pass, maximum blocks
# in a final band, and maximum events in one window partition of the running sum.
FAN_OUT = 16
BAND_BLOCKS = 256
RUN_EVENTS = 1024


def assign_slots(blocks: DataFrame, n_slots: int) -> DataFrame:
    """Return the blocks scheduled in the first ``n_slots`` slots, with a ``slot`` column added.

    Each slot is assigned to the block with the earliest ``deadline`` among those whose ``release``
    time has been reached. Ties are broken by ascending ``stream``.
    """
    ranked, n_blocks = with_row_index(blocks, ["deadline", "stream"], "rank")
    # Each event is either a block release or, if its rank is null, a slot.
    events = ranked.selectExpr("release as time", "rank", "false as is_slot").union(
        blocks.sparkSession.range(n_slots).selectExpr("id", "null", "true")
    )
    events, _ = with_row_index(events, ["time", "is_slot", "rank"], "event")
    events = events.selectExpr("0L as band", "event", "time", "rank")

    n_passes = 0
    while BAND_BLOCKS * FAN_OUT**n_passes < n_blocks:
        n_passes += 1
    final_width = -(-n_blocks // FAN_OUT**n_passes)
    for remaining in reversed(range(n_passes)):
        events = checkpoint_to_parquet(
            _split_bands(events, final_width * FAN_OUT**remaining), "bands"
        )
    return ranked.join(_assign_slots_within_bands(events), "rank").drop("rank")


def _split_bands(events: DataFrame, width: int) -> DataFrame:
    """Split each band into sub-bands of ``width`` ranks, each with the slots that it fills.

    For each cut point, a running balance counts the releases ranked before the cut minus the
    slots. When a slot takes the balance to a new minimum, that queue is empty, so the slot belongs
    to a sub-band after the cut.
    """
    cut_points = range(1, FAN_OUT)
    events = events.selectExpr("*", f"event div {RUN_EVENTS} as run")
    run_window = "over (partition by band, run order by event rows between unbounded preceding and {})"
    prior_runs_window = "over (partition by band order by run rows between unbounded preceding and 1 preceding)"
    balances = events.selectExpr(
        "*",
        *(
            f"sum(coalesce(int(rank div {width} % {FAN_OUT} < {cut}), -1))"
            f" {run_window.format('current row')} as balance_{cut}"
            for cut in cut_points
        ),
    )
    run_stats = balances.groupBy("band", "run").agg(
        *(
            F.max_by(f"balance_{cut}", "event").alias(f"net_{cut}")
            for cut in cut_points
        ),
        *(F.min(f"balance_{cut}").alias(f"low_{cut}") for cut in cut_points),
    )
    queue_lengths = run_stats.selectExpr(
        "*",
        *(
            f"coalesce(sum(net_{cut}) {prior_runs_window}, 0) as start_{cut}"
            for cut in cut_points
        ),
    ).selectExpr(
        "band",
        "run",
        *(
            f"start_{cut} - least(min(start_{cut} + low_{cut}) {prior_runs_window}, 0) as waiting_{cut}"
            for cut in cut_points
        ),
    )
    sub_band_expr = " + ".join(
        f"int(balance_{cut} <"
        f" least(min(balance_{cut}) {run_window.format('1 preceding')}, -waiting_{cut}))"
        for cut in cut_points
    )
    band_expr = (
        f"coalesce(rank div {width}, band * {FAN_OUT} + {sub_band_expr}) as band"
    )
    return balances.join(queue_lengths, ["band", "run"]).selectExpr(
        band_expr, "event", "time", "rank"
    )


def _assign_slots_within_bands(events: DataFrame) -> DataFrame:
    """Assign each ``rank``, in order, its band's first free ``slot`` at or after its release."""
    is_slot = F.col("rank").isNull()
    bands = events.groupBy("band").agg(
        F.sort_array(F.collect_list(F.when(~is_slot, F.struct("rank", "time")))).alias(
            "blocks"
        ),
        F.sort_array(F.collect_list(F.when(is_slot, F.col("time")))).alias("free"),
    )

    def schedule_block(state: Column, block: Column) -> Column:
        def claim_slot(slot: Column) -> Column:
            free_slots = F.coalesce(F.array_remove(state.free, slot), state.free)
            return F.struct(
                free_slots.alias("free"),
                F.array_append(state.taken, slot).alias("taken"),
            )

        return bind(
            F.get(F.filter(state.free, lambda slot: slot >= block.time), 0), claim_slot
        )

    initial_state = F.struct("free", F.array().cast("array<bigint>").alias("taken"))
    scheduled = bands.select(
        "blocks.rank",
        F.aggregate("blocks", initial_state, schedule_block).taken.alias("slot"),
    )
    return scheduled.select(F.inline(F.arrays_zip("rank", "slot"))).where(
        "slot is not null"
    )
