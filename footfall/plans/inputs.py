"""Shared query inputs, defined both as DataFrames and as SQL CTEs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import parsing, records, references, requests
from footfall.operators.inventory import build_inventory
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Builds input DataFrames from the tables in a data directory, using the given settings."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, name)

    def accepted(self) -> DataFrame:
        """Return the log lines that contain a valid asset request."""
        return parsing.accepted_lines(
            self.table("access_logs"), self.settings.asset_filter
        )

    def downloads(self) -> DataFrame:
        """Return the parsed records of well-formed download log lines across all environments."""
        return records.downloads(self.table("access_logs"))

    def stored_requests(self) -> DataFrame:
        """Return the deduplicated requests from the history."""
        return requests.distinct_requests(self.table("request_history"))

    def all_requests(self) -> DataFrame:
        """Return the deduplicated union of requests from the history and the logs."""
        return requests.distinct_requests(
            self.table("request_history"), self.accepted()
        )

    def stored_uses(self) -> DataFrame:
        """Return the asset uses (successful requests) from the history."""
        return requests.uses(self.stored_requests(), self.settings.asset_filter)

    def all_uses(self) -> DataFrame:
        """Return the asset uses (successful requests) from the history and the logs."""
        return requests.uses(self.all_requests(), self.settings.asset_filter)

    def inventory(self, *extra_cols: str) -> DataFrame:
        """Return the asset inventory, including any requested extra columns from the listing."""
        listing_df = self.table("asset_listing")
        return build_inventory(
            listing_df,
            self.settings.inventory_filter,
            self.settings.inventory_prefix,
            extra_cols,
        )

    def source_files(self) -> DataFrame:
        """Return the source files that belong to the configured repository owner."""
        return references.filter_by_owner(
            self.table("source_files"), self.settings.repository_owner
        )

    def asset_references(self) -> DataFrame:
        """Return the source lines that contain a script tag."""
        return references.asset_references(
            self.source_files(), self.settings.search_strings
        )

    def script_tags(self) -> DataFrame:
        """Return all script tags from source files that mention the asset host."""
        return references.script_tag_scan(
            self.source_files(), self.settings.search_strings
        )


_PARSE_UTC_TIMESTAMP_SQL = r"""
CASE WHEN regexp_full_match(
    time_text, '\d{1,2}/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]((0\d|1[0-7])[0-5]\d|1800)')
  AND time_text NOT LIKE '%/0000:%'
THEN try_strptime(time_text[:-7], '%d/%b/%Y:%H:%M:%S') - to_minutes(
    if(time_text[-5] = '-', -1, 1) * (try_cast(time_text[-4:-3] AS INT) * 60 + try_cast(time_text[-2:] AS INT))) END
"""

DECODED_PATH_SQL = """
if(regexp_full_match(path, '([^%]|%[0-9A-Fa-f]{2})*'), coalesce(try(url_decode(path)), path), path)
"""

_SPACE = r"[\t-\r\x{FEFF}\p{Z}]"
_SCRIPT_TAG_WITH_PREFIX = r"""(?s)(.*?)<[sS][cC][rR][iI][pP][tT][^>]*?[ \t-\r][sS][rR][cC]=["'']([^"'']*)["'']"""

# SQL equivalents of Inputs under the default settings. Queries append more CTEs (", name AS (...)") or a final SELECT.
INPUT_CTES_SQL = rf"""
WITH line_parts AS (
  SELECT *, split_part(line, '"', 1) AS head, string_split(rtrim(split_part(line, '"', 2), ' '), ' ') AS words,
         regexp_extract(split_part(line, '"', 1), '^[^\[\]]*\[([^\]]*)\]', 1) AS time_text,
         regexp_extract(line, '(?s)HTTP/1\.1".?(.?.?.?)', 1) AS status_text
  FROM access_logs),
classified AS (
  SELECT file_path, file_modification_time, line_number, line, words[1] AS request_type, words[2][2:] AS asset,
         {_PARSE_UTC_TIMESTAMP_SQL} AS ts,
         if(regexp_full_match(status_text, '[\d+-]\d\d'), try_cast(status_text AS INT), NULL) AS status_code,
         CASE WHEN NOT contains(line, ' REST.GET.OBJECT ') THEN 'wrong_operation'
              WHEN strpos(line, '"') IN (0, length(line)) THEN 'no_request_section'
              WHEN len(words) <> 3 THEN 'bad_request_shape'
              WHEN NOT contains(head, '[') THEN 'timestamp_start_missing'
              WHEN NOT contains(head, ']') THEN 'timestamp_end_missing'
              WHEN strpos(head, ']') < strpos(head, '[') THEN 'timestamp_markers_reversed'
              WHEN ts IS NULL THEN 'timestamp_unparseable'
              WHEN words[2] = '' THEN 'empty_uri'
              WHEN NOT contains(asset, 'cidev/') THEN 'asset_not_in_path'
              WHEN status_code IS NULL THEN 'status_missing' END AS reason
  FROM line_parts),
accepted AS (SELECT * EXCLUDE (reason) FROM classified WHERE reason IS NULL),
logged_requests AS (SELECT DISTINCT request_type, asset, ts, status_code FROM accepted),
served_anywhere AS (
  SELECT DISTINCT request_type, asset, ts, status_code FROM classified
  WHERE (reason IS NULL OR reason = 'asset_not_in_path') AND status_code < 400),
stored_requests AS (SELECT DISTINCT * FROM request_history WHERE COLUMNS(*) IS NOT NULL),
all_requests AS (FROM logged_requests UNION FROM stored_requests),
stored_uses AS (SELECT *, regexp_replace(asset, '^cidev/', '') AS name FROM stored_requests WHERE status_code < 400),
all_uses AS (SELECT *, regexp_replace(asset, '^cidev/', '') AS name FROM all_requests WHERE status_code < 400),
stored_failures AS (
  SELECT *, regexp_replace(split_part(asset, '?', 1), '^cidev/', '') AS path
  FROM stored_requests WHERE status_code >= 400),
cleaned_requests AS (
  SELECT *, {DECODED_PATH_SQL} AS clean_name
  FROM (SELECT *, regexp_replace(split_part(asset, '?', 1), '^cidev/', '') AS path FROM all_requests)),
inventory AS (SELECT DISTINCT * FROM asset_listing),
record_texts AS (
  SELECT unnest(regexp_extract(line,
    '^[^ "]+ [^ "]+ \[([^\]]*)\] ([^ "]+) ([^ "]+) ([^ "]+) ([^ "]+) ([^ "]+) "([^"]*)" (\d{{3}}) ([^ "]+) '
    || '(\d{{1,12}}|-) (\d{{1,12}}|-) (\d{{1,12}}|-) (\d{{1,12}}|-) "([^"]*)" "([^"]*)"',
    ['time_text', 'client_ip', 'requester', 'request_id', 'operation', 'object_key', 'request', 'status_code',
     'error_code', 'bytes_sent', 'object_size', 'total_ms', 'turnaround_ms', 'referrer', 'user_agent']))
  FROM (SELECT DISTINCT line FROM access_logs)),
records AS (
  SELECT {_PARSE_UTC_TIMESTAMP_SQL} AS ts, * EXCLUDE (time_text) REPLACE (
    try_cast(status_code AS INT) AS status_code, try_cast(bytes_sent AS BIGINT) AS bytes_sent,
    try_cast(object_size AS BIGINT) AS object_size, try_cast(total_ms AS BIGINT) AS total_ms,
    try_cast(turnaround_ms AS BIGINT) AS turnaround_ms)
  FROM (SELECT nullif(COLUMNS(*), '-') FROM record_texts) WHERE ts IS NOT NULL),
named_records AS (
  SELECT *, {DECODED_PATH_SQL} AS asset
  FROM (SELECT *, if(starts_with(object_key, 'cidev/'), object_key[7:], NULL) AS path FROM records)),
downloads AS (FROM named_records WHERE operation = 'REST.GET.OBJECT'),
changes AS (
  SELECT *, operation = 'REST.DELETE.OBJECT' AS deleted FROM named_records
  WHERE operation IN ('REST.PUT.OBJECT', 'REST.DELETE.OBJECT') AND status_code BETWEEN 200 AND 299),
files AS (SELECT DISTINCT repository, filepath, content FROM source_files WHERE repo_owner = 'home-org'),
matching_files AS (FROM files WHERE regexp_matches(content, 'CDN_URL|cdnUrlJs|CDN_URL_JS|CDN_HOST')),
source_lines AS (
  SELECT repository, filepath, generate_subscripts(string_split(content, chr(10)), 1)::INT AS linenumber,
         regexp_replace(unnest(string_split(content, chr(10))), '^{_SPACE}+|{_SPACE}+$', '', 'g') AS line
  FROM matching_files),
script_lines AS (
  SELECT *, regexp_extract(line,
    '<[sS][cC][rR][iI][pP][tT]{_SPACE}+[^>]*[sS][rR][cC]=["''][^"'']*/([^"'']+\.[jJ][sS])["'']', 1) AS name
  FROM source_lines WHERE name <> ''),
tag_texts AS (
  SELECT repository, filepath, stretches, generate_subscripts(stretches, 1)::INT AS occurrence,
         unnest(regexp_extract_all(content, '{_SCRIPT_TAG_WITH_PREFIX}', 1)) AS lead_in,
         unnest(regexp_extract_all(content, '{_SCRIPT_TAG_WITH_PREFIX}', 2)) AS url
  FROM (SELECT *, regexp_extract_all(content, '{_SCRIPT_TAG_WITH_PREFIX}') AS stretches FROM matching_files)),
script_tags AS (
  SELECT repository, filepath, occurrence,
         len(string_split(concat(array_to_string(stretches[:occurrence - 1], ''), lead_in), chr(10)))::INT
           AS linenumber,
         url, regexp_extract_all(url, '(?:CDN_URL|cdnUrlJs|CDN_HOST)[^/]*/([^?#]*)', 1)[1] AS asset
  FROM tag_texts)
"""
