"""SQL expressions for parsing log text.

The patterns avoid backtracking, so very long lines match in linear time without growing the stack.
"""

from runledger.conventions import SQL_FAILURE_MARKER
from runledger.functions.masking import mask_line
from runledger.functions.sql import literal

PLACEHOLDER = "<*>"
CAUSED_BY = "Caused by: "
HEADER_TIME_LENGTH = len("yy/MM/dd HH:mm:ss")

_LINE = literal(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)")
_WORD_WITH_DIGIT = literal(r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+")
_EXCEPTION = literal(
    rf"\A(?:{CAUSED_BY})?((?:[\w$]++\.)++[\w$]++(?<=Exception|Error))(?::|\z)"
)
_EXPORTED_ROWS = literal(r"Exported ([0-9]{1,12}) rows to ")
_HEADER = literal(
    r"\A\d\d/\d\d/\d\d \d\d:\d\d:\d\d (?:TRACE|DEBUG|INFO|WARN|ERROR|FATAL) [^ :]++: "
)


def split_file_lines(text: str) -> str:
    """Split file content on CRLF, LF or CR. A trailing terminator does not add an empty line."""
    return f"regexp_extract_all({text}, {_LINE}, 1)"


def split_content_lines(log_content: str) -> str:
    """Split a stored audit log into lines, using LF as the only separator."""
    return rf"split({log_content}, '\n', -1)"


def has_sql_failure(text: str) -> str:
    return f"contains({text}, {literal(SQL_FAILURE_MARKER)})"


def extract_line_template(line: str) -> str:
    """Mask the line and replace every word containing an ASCII digit with ``<*>``."""
    return f"regexp_replace({mask_line(line)}, {_WORD_WITH_DIGIT}, '{PLACEHOLDER}')"


def is_exception(line: str) -> str:
    """Check whether the line starts a Java stack trace or one of its ``Caused by`` sections."""
    has_keyword = f"(contains({line}, 'Exception') OR contains({line}, 'Error'))"
    return f"({has_keyword} AND {line} RLIKE {_EXCEPTION})"


def extract_exception_class(line: str) -> str:
    return f"regexp_extract({line}, {_EXCEPTION}, 1)"


def has_exported_row_count(line: str) -> str:
    return f"(contains({line}, 'Exported ') AND {line} RLIKE {_EXPORTED_ROWS})"


def extract_exported_row_count(line: str) -> str:
    """Extract N from the first ``Exported N rows to`` in the line."""
    return f"try_cast(regexp_extract({line}, {_EXPORTED_ROWS}, 1) AS BIGINT)"


def is_header(line: str) -> str:
    return f"({line} RLIKE {_HEADER})"


def extract_header(line: str) -> str:
    """Extract the ``yy/MM/dd HH:mm:ss LEVEL Logger: `` prefix, or an empty string if absent."""
    return f"regexp_extract({line}, {_HEADER}, 0)"


def parse_header_time(header: str) -> str:
    """Parse a log record header's timestamp as UTC; null if the date or time is invalid."""
    timestamp_text = (
        f"concat('20', replace(left({header}, {HEADER_TIME_LENGTH}), '/', '-'), 'Z')"
    )
    return _null_if_no_header(header, f"try_cast({timestamp_text} AS TIMESTAMP_LTZ)")


def extract_header_origin(header: str) -> str:
    """Extract ``LEVEL Logger`` from a log record header."""
    after_time = f"substr({header}, {HEADER_TIME_LENGTH + 2})"
    return _null_if_no_header(header, f"substring_index({after_time}, ':', 1)")


def _null_if_no_header(header: str, expr: str) -> str:
    return f"if({header} = '', NULL, {expr})"
