"""Run each key's ordered events through a finite state machine.

This fold has no merge step, so a naive implementation needs all of a key's events in one task.
However, a sequence of events defines a state transition function, and these functions compose. Each
slice of a key is reduced to its transition function, and the few results are then applied in order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import SLICE, find_hot_keys

# Events are sorted in memory, so a window function further splits each slice into runs of this length.
RUN_LENGTH = 10_000


def fold_states(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    event_col: str,
    transitions: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Return the final ``state`` and ``n_events`` for each key.

    ``transitions[state][event]`` is the next state, and unlisted events leave the state unchanged.
    The first state in ``transitions`` is the initial state.
    """
    states = list(transitions)
    events = sorted({name for targets in transitions.values() for name in targets})
    # States and events are encoded as indices. Row 0 is the identity transition, used for unknown events.
    table = F.lit(
        [
            [states.index(transitions[state].get(name, state)) for state in states]
            for name in [None, *events]
        ]
    )
    event_code = F.coalesce(
        F.array_position(F.lit(events), F.col(event_col)), F.lit(0)
    ).cast("int")

    def apply_events(start_state: Column) -> Column:
        return F.aggregate(
            "_steps.code", start_state, lambda state, event: table[event][state]
        )

    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    runs = (
        find_hot_keys(df, keys, order)
        .sliced(df)
        .select(
            *keys,
            SLICE,
            F.row_number().over(slice_window).alias("turn"),
            event_code.alias("code"),
        )
        .groupBy(*keys, SLICE, F.expr(f"turn div {RUN_LENGTH}").alias("_run"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "code"))).alias("_steps"),
            F.count("*").alias("n_events"),
        )
        .withColumn("_effect", F.transform(table[0], apply_events))
    )
    composed = _compose_transitions(
        _compose_transitions(runs, [*keys, SLICE], "_run"), keys, SLICE
    )
    return composed.select(
        *keys, F.lit(states)[F.col("_effect")[0]].alias("state"), "n_events"
    )


def _compose_transitions(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Compose each key's ``_effect`` arrays in order. Each array maps start states to end states."""
    compose_expr = """aggregate(slice(_parts._effect, 2, size(_parts)), _parts[0]._effect,
                           (so_far, effect) -> transform(so_far, state -> effect[state])) AS _effect"""
    sorted_transitions = F.sort_array(F.collect_list(F.struct(order, "_effect"))).alias(
        "_parts"
    )
    grouped = df.groupBy(*keys).agg(
        sorted_transitions, F.sum("n_events").alias("n_events")
    )
    return grouped.selectExpr(*keys, compose_expr, "n_events")
