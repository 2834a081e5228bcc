"""Access-log line format and parsing expressions.

A valid line consists of space-separated fields, with ``-`` for a missing value::

    owner bucket [04/Apr/2025:07:05:09 +0000] client_ip requester request_id operation object_key
    "GET /path HTTP/1.1" status_code error_code bytes_sent object_size total_ms turnaround_ms "referrer" "user_agent"

Both parsers first split a line into *sections* on double quotes. Splitting on a single character is several times
faster than matching the whole line with a regex, so regexes are used only for the short parts that need them.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.times import to_utc_ntz

# Object store operation names, the request field suffix, and the log timestamp format.
DOWNLOAD_OPERATION = "REST.GET.OBJECT"
UPLOAD_OPERATION = "REST.PUT.OBJECT"
DELETE_OPERATION = "REST.DELETE.OBJECT"
REQUEST_END = 'HTTP/1.1"'
TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss xx"

# Section indexes of a valid line.
HEAD, REQUEST, OUTCOME, REFERRER, GAP, USER_AGENT, REST = range(7)

_TIMESTAMP_PATTERN = r"\d{1,2}/[A-Za-z]{3}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}"
_RESPONSE_FIELDS_PATTERN = r"\A \d{3} [^ ]++ (?:(?:\d{1,12}+|-) ){4}\z"
_HEAD_FIELD_COUNT = 9


def contains_operation(line: Column, operation: str) -> Column:
    """Return whether the line contains the operation name surrounded by spaces."""
    return line.contains(f" {operation} ")


def split_on_quotes(line: Column, last: int = REST) -> Column:
    """Split the line on double quotes; the section at index ``last`` holds the remainder."""
    return F.split(line, '"', last + 1)


def words(section: Column) -> Column:
    """Split a section on every space, preserving empty tokens."""
    return F.split(section, " ")


def _extract_timestamp(text: Column, pattern: str) -> Column:
    # Yield null instead of an empty string when nothing matches, avoiding the cost of a parse exception.
    timestamp_str = F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
    return to_utc_ntz(F.try_to_timestamp(timestamp_str, F.lit(TIME_FORMAT)))


def parse_bracketed_timestamp(head: Column) -> Column:
    """Parse the text between the first ``[`` and the first ``]`` into a UTC timestamp; null unless strictly valid."""
    return _extract_timestamp(head, rf"\A[^\[\]]*+\[({_TIMESTAMP_PATTERN})\]")


def extract_status_code(line: Column) -> Column:
    """Extract the three-character status code one character after the first ``REQUEST_END``; null if absent."""
    status_str = F.regexp_extract(
        line, rf"(?s){re.escape(REQUEST_END)}(?:.([\d+-]\d\d))?", 1
    )
    return F.nullif(status_str, F.lit("")).cast("int")


def parse_valid_line_timestamp(sections: Column, head_tokens: Column) -> Column:
    """Parse a line's UTC timestamp from its sections and head tokens; null if the line is malformed."""
    only_last_token_empty = (F.size(head_tokens) == _HEAD_FIELD_COUNT + 1) & (
        F.array_position(head_tokens, "") == _HEAD_FIELD_COUNT + 1
    )
    is_valid = (
        (F.size(sections) == REST + 1)
        & (F.get(sections, GAP) == " ")
        & only_last_token_empty
        & F.get(sections, OUTCOME).rlike(_RESPONSE_FIELDS_PATTERN)
    )
    timestamp_field = F.concat_ws(" ", F.get(head_tokens, 2), F.get(head_tokens, 3))
    return F.when(
        is_valid,
        _extract_timestamp(timestamp_field, rf"\A\[({_TIMESTAMP_PATTERN})\]\z"),
    )


def parse_valid_line_fields(
    sections: Column, head_tokens: Column, response_tokens: Column
) -> dict[str, Column]:
    """Parse the fields after the timestamp of a valid line from its sections and its head and response tokens."""

    def get_field(values: Column, index: int) -> Column:
        return F.nullif(F.get(values, index), F.lit("-"))

    return {
        "client_ip": get_field(head_tokens, 4),
        "requester": get_field(head_tokens, 5),
        "request_id": get_field(head_tokens, 6),
        "operation": get_field(head_tokens, 7),
        "object_key": get_field(head_tokens, 8),
        "request": get_field(sections, REQUEST),
        "status_code": F.get(response_tokens, 1).try_cast("int"),
        "error_code": get_field(response_tokens, 2),
        "bytes_sent": get_field(response_tokens, 3).try_cast("bigint"),
        "object_size": get_field(response_tokens, 4).try_cast("bigint"),
        "total_ms": get_field(response_tokens, 5).try_cast("bigint"),
        "turnaround_ms": get_field(response_tokens, 6).try_cast("bigint"),
        "referrer": get_field(sections, REFERRER),
        "user_agent": get_field(sections, USER_AGENT),
    }
