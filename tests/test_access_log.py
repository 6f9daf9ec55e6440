"""Tests for access log storage and retention."""

import json
from datetime import datetime, timedelta

from eventlake.schemas import ACCESS_LOG_FIELDS
from eventlake.sources.access_log import AccessLog
from eventlake.sources.inputs import read_input
from tests.support import list_data_files, list_stored_files, collect_tuples, utc

TIME_FORMAT = "%d/%b/%Y:%H:%M:%S %z"


def parse_log_time(text):
    try:
        timestamp = datetime.strptime(text or "", TIME_FORMAT)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(TIME_FORMAT) == text else None


def test_every_record_has_all_access_log_fields(spark, tmp_path, awkward_data):
    requests = read_input(spark, awkward_data, "gateway_requests")
    AccessLog(spark, str(tmp_path)).append(requests, "load")
    lines = [
        line
        for name in list_data_files(tmp_path)
        for line in (tmp_path / name).open("rb")
    ]
    assert len(lines) == requests.count()
    assert {tuple(json.loads(line)) for line in lines} == {
        tuple(ACCESS_LOG_FIELDS.values())
    }


def test_expire_scans_only_cutoff_partition_and_deletes_expired_data(
    spark, tmp_path, awkward_data
):
    requests = read_input(spark, awkward_data, "gateway_requests")
    log = AccessLog(spark, str(tmp_path))
    log.append(requests, "load")
    # Truncate this partition's files: if they were scanned, it would be missing from the report.
    for path in (tmp_path / "log_day=2025-01-01").iterdir():
        path.write_text("")
    cutoff = utc("2024-12-14T12:00:00")
    report = collect_tuples(log.expire(cutoff + timedelta(days=30)))
    assert (
        sum(retained + expired for _, retained, expired in report) == requests.count()
    )
    lines = [
        line
        for path in list_stored_files(tmp_path, ".c000.json")
        for line in path.open("rb")
    ]
    assert lines and all(
        parse_log_time(json.loads(line)["requestTime"]) >= cutoff for line in lines
    )
