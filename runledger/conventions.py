"""String constants and status codes shared with the launcher and audit table consumers."""

# Application name used when a request does not specify one.
DEFAULT_APP_NAME = "bd-spark-dap-job"

# Launcher states. A state's index is its job_status code.
STATES = (
    "UNKNOWN",
    "CONNECTED",
    "SUBMITTED",
    "RUNNING",
    "FINISHED",
    "FAILED",
    "KILLED",
    "LOST",
)
RUNNING = STATES.index("RUNNING")
FINISHED = STATES.index("FINISHED")
FAILED = STATES.index("FAILED")
KILLED = STATES.index("KILLED")
LOST = STATES.index("LOST")
FINAL_STATES = STATES[FINISHED:]

# A log line containing this text marks its run as failed, regardless of the run's final state.
SQL_FAILURE_MARKER = "java.sql.SQLException:"

# Prefixes that identify a Base64 request echoed in a log, and the masks that replace those lines.
BRACKETED_SECRET_PREFIX = "[ey"
SECRET_PREFIX = "ey"
MASK = "********<mask>**********"
INDENTED_MASK = "    ********<mask>**********"

# Audit record text: the success banner and the two entries of a running record.
SUCCESS_BANNER = "作业导出成功，详情如下："
REQUEST_HEADING = "入参："
APPLICATION_HEADING = "appId="
WAITING_SUFFIX = ",The task is executing, please wait ...."
WAITING_NOTICE = f"{APPLICATION_HEADING}null{WAITING_SUFFIX}"

# A run writes its audit row twice: when it is submitted and when it ends.
RUNNING_PHASE = 0
CLOSING_PHASE = 1

# Name of the relational audit table.
AUDIT_DATABASE_TABLE = "data_security_export_job_log"
