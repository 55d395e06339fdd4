"""Gap-based sessionization that tolerates hot keys.

Time is bucketed into slots as wide as the gap, so all events of one key and slot share a session.
Callers pre-aggregate to one row per key and slot. Only those rows are sorted, so a key's window
partition is bounded by the number of time slots, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from runledger.functions.times import to_micros, micros_between, time_bucket


def session_slot(timestamp: str, gap: timedelta) -> str:
    gap_seconds = gap // timedelta(seconds=1)
    if gap_seconds < 1:
        raise ValueError("A session gap must be at least one second")
    return time_bucket(timestamp, gap_seconds)


def with_session(
    slots_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    *,
    inclusive: bool,
    named_by: str,
) -> DataFrame:
    """Add a ``session`` id: the value of ``named_by`` in the session's first slot.

    ``slots_df`` has ``first_at``, its ``slot``, and ``last_at``, which may fall in a later slot.
    ``inclusive`` controls whether an idle time of exactly ``gap`` still continues a session.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY slot"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    idle_micros = micros_between(f"max(last_at) {over_preceding}", "first_at")
    is_same_session = f"{idle_micros} {'<=' if inclusive else '<'} {to_micros(gap)}"
    return slots_df.selectExpr(
        "*", f"if({is_same_session}, NULL, {named_by}) AS _opens"
    ).selectExpr(
        *slots_df.columns, f"last(_opens, true) OVER ({window_spec}) AS session"
    )
