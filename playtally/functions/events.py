"""Event name constants, predicates and aggregates for staged events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names that the game client sends.
REGISTER = "user_register"
SESSION_START = "session_start"
SESSION_END = "session_end"
LEVEL_START = "level_start"
LEVEL_COMPLETE = "level_complete"
PURCHASE = "iap_purchase"
AD = "ad_impression"
CHURN = "user_churn"

PLAY_EVENTS = (SESSION_START, SESSION_END, LEVEL_START, LEVEL_COMPLETE, PURCHASE, AD)
KNOWN_EVENTS = (REGISTER, *PLAY_EVENTS, CHURN)

# Results of a completed level.
WIN = "win"
FAIL = "fail"


def _sql_in_predicate(column: str, values: tuple[str, ...]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def has_event_name(*names: str) -> Column:
    """Return whether ``event_name`` is in ``names``, or null if it is null."""
    return F.expr(_sql_in_predicate("event_name", names))


def completed_with(*results: str) -> Column:
    """Return whether the event is a level completion with one of ``results``."""
    return F.expr(
        f"event_name = {LEVEL_COMPLETE!r} AND {_sql_in_predicate('result', results)}"
    )


def has_session_id() -> Column:
    """Return whether ``session_id`` is neither null nor empty."""
    return F.expr("session_id IS NOT NULL AND session_id != ''")


def revenue(*names: str) -> Column:
    """Return ``revenue_usd`` for ``names`` (default: purchases and ads). Amounts on other events are ignored as noise."""
    return F.when(has_event_name(*(names or (PURCHASE, AD))), F.col("revenue_usd"))


def first_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct with ``columns`` of the earliest event, ordered by timestamp (nulls last), then id."""
    event = F.struct(
        F.col("event_ts").isNull().alias("untimed"), "event_ts", "event_id", *columns
    )
    return F.min(event if where is None else F.when(where, event))


def latest(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct with ``columns`` of the latest event, ordered by timestamp (nulls first), then id."""
    event = F.struct("event_ts", "event_id", *columns)
    return F.max(event if where is None else F.when(where, event))
