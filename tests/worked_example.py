"""Ten synthetic tickets whose expected summary was computed by hand."""

from ringtally.functions.tickets import ZERO_DATE
from tests.rows import call, missed

TICKETS = [
    call("10:05:00.9", 60.2, post_call_time=10),
    call("10:40", 120),
    # Flagged as answered by the platform, but has no valid answer time.
    call("10:50", 25, answer_time=ZERO_DATE, post_call_time=5),
    missed("11:10", 5),
    missed("11:20", 301, answer_time="2024-03-05 11:20:01"),
    missed("11:30", agent_name="N/A", end_time=None, talk_time=None),
    call("11:40", status="RECORDING"),
    call("11:45", status=None),
    call(
        "12:00", 30, client_id=9, marker_type=None, agent_name="Luis", post_call_time=4
    ),
    missed(
        "12:10", 0, agent_id="A2", agent_name="Luis", answer_time=None, talk_time=-1
    ),
]
