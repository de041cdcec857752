"""Column expressions for ticket-level business rules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

from ringtally.functions.clock import seconds_between
from ringtally.functions.numeric import ColumnOrName, is_true
from ringtally.functions.text import upper_case

# Sentinel values the phone platforms use for "no agent", "never answered" and "call in progress".
NO_AGENT = "\\N"
ZERO_DATE = "0000-00-00 00:00:00"
IN_PROGRESS = "RECORDING"
# Default value and maximum length for agent and campaign names in the summary.
MISSING_LABEL = "N/A"
LABEL_LENGTH = 255

INBOUND = "IN"
OUTBOUND = "OUT"
DELETE_OP = "D"


def has_agent() -> Column:
    """Return whether the ticket has an agent, or null when ``agent_id`` is null."""
    return col("agent_id") != NO_AGENT


def was_answered() -> Column:
    """Return whether the call has both an agent and an answer time. Never null.

    All call counts use this predicate. The platform's ``is_answered`` flag can contradict it
    and is used for after-call work only.
    """
    return is_true(has_agent() & (col("answer_time") != ZERO_DATE))


def answering_agent() -> Column:
    """Return the ID of the agent who answered the call, or null if it was unanswered."""
    return when(was_answered(), col("agent_id"))


def handle_time() -> Column:
    """Return the seconds from the start to the end of the call. May be negative."""
    return seconds_between("start_time", "end_time")


def after_call_work() -> Column:
    """Return the seconds of after-call work for calls that the platform flags as answered."""
    return when(col("is_answered") == 1, col("post_call_time"))


def label(name: ColumnOrName) -> Column:
    """Convert an agent or campaign name to a summary key: truncated and never null."""
    return coalesce(substring(name, 1, LABEL_LENGTH), lit(MISSING_LABEL))


def normalized_caller_number() -> Column:
    """Return the customer's number with non-digits removed. Empty for withheld numbers."""
    return regexp_replace("source_number", "[^0-9]+", "")


def outcome_code() -> Column:
    """Return the agent's outcome code, trimmed and uppercased, or null if missing or blank."""
    return nullif(upper_case(trim("typification_code")), lit(""))
