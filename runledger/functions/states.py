"""SQL expressions for launcher states and their status codes. State names must match exactly."""

from runledger.conventions import FAILED, FINAL_STATES, FINISHED, RUNNING, STATES
from runledger.functions.sql import literals

IS_OPEN = f"job_status = {RUNNING}"
IS_CLOSED = f"job_status <> {RUNNING}"
IS_SUCCESSFUL = f"job_status = {FINISHED}"
IS_UNSUCCESSFUL = f"job_status >= {FAILED}"


def is_final(state: str) -> str:
    return f"({state} IN ({literals(FINAL_STATES)}))"


def state_code(state: str) -> str:
    """Map a launcher state to its status code, or to null if the state is not recognized."""
    branches = " ".join(
        f"WHEN '{name}' THEN {code}" for code, name in enumerate(STATES)
    )
    return f"CASE {state} {branches} END"


def state_or_other(state: str) -> str:
    return f"if({state} IN ({literals(STATES)}), {state}, 'OTHER')"
