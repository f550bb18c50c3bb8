"""Grader attempts fetched from a statistics endpoint, one task per time slice.

A Python data source splits ``[start, end)`` into half-open slices of
``step`` seconds; each slice is one input partition, so slices are fetched
in parallel by the executors and a failed request fails (and retries) only
its own task.  Each response is a JSON array of attempt records.  The
transport is pluggable: by default an HTTP GET with the slice bounds as
query parameters, or any importable ``module:function`` taking
``(url, params)`` and returning the decoded JSON list.  Credentials and the
endpoint are caller inputs.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import json
from typing import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

RECORD_FIELDS = ("lti_user_id", "passback_params", "is_correct", "attempt_type", "created_at")
FEED_SCHEMA = (
    "lti_user_id string, passback_params string, is_correct string, attempt_type string, "
    "created_at string, fetched_at timestamp_ntz, slice_start timestamp_ntz"
)
TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def http_get_json(url: str, params: dict):
    """GET ``url`` with ``params``; an HTTP error raises and fails the task."""
    import urllib.parse
    import urllib.request

    query = urllib.parse.urlencode(params)
    with urllib.request.urlopen(f"{url}?{query}", timeout=120) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _load_transport(spec: str | None):
    if not spec:
        return http_get_json
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _as_json_text(record: dict, key: str):
    """A field as the text of its JSON value (``1``, ``true``, ``"1"``,
    ``null``); an absent field is null."""
    if key not in record:
        return None
    return json.dumps(record[key], ensure_ascii=False)


class _Slice(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


def time_slices(start, end, step_seconds: int) -> list[tuple[_dt.datetime, _dt.datetime]]:
    """``[start, end)`` cut into half-open slices of ``step_seconds``; the last may be shorter."""
    start, end = (_dt.datetime.fromisoformat(str(t)) for t in (start, end))
    step, found = _dt.timedelta(seconds=step_seconds), []
    while start < end:
        found.append((start, min(start + step, end)))
        start += step
    return found


def _step(options: dict) -> int:
    return int(options.get("step_seconds", "86400"))


def _partitions(start: str, end: str, options: dict) -> list[_Slice]:
    return [_Slice(*(t.isoformat(sep=" ") for t in bounds)) for bounds in time_slices(start, end, _step(options))]


class AttemptFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return _partitions(self.options["start"], self.options["end"], self.options)

    def read(self, partition: _Slice) -> Iterator[tuple]:
        transport = _load_transport(self.options.get("transport"))
        params = json.loads(self.options.get("params", "{}"))
        params[self.options.get("start_param", "start")] = partition.start
        params[self.options.get("end_param", "end")] = partition.end
        records = transport(self.options["url"], params)
        fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        slice_start = _dt.datetime.fromisoformat(partition.start)
        text_correct = self.options.get("is_correct_as_json", "true") == "true"
        for rec in records:
            yield (
                rec.get("lti_user_id"),
                rec.get("passback_params"),
                _as_json_text(rec, "is_correct") if text_correct else rec.get("is_correct"),
                rec.get("attempt_type"),
                rec.get("created_at"),
                fetched,
                slice_start,
            )


class AttemptFeedStreamReader(DataSourceStreamReader):
    """Reads slice after slice as time goes by; the offset is the end of the last one.

    Only slices that are over are fetched.  With an ``end`` the stream stops there.
    """

    def __init__(self, options: dict):
        self.options = options

    def initialOffset(self) -> dict:
        return {"end": str(_dt.datetime.fromisoformat(self.options["start"]))}

    def latestOffset(self) -> dict:
        start = _dt.datetime.fromisoformat(self.options["start"])
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        end = min(now, _dt.datetime.fromisoformat(self.options["end"])) if self.options.get("end") else now
        step = _dt.timedelta(seconds=_step(self.options))
        return {"end": str(start + max(0, (end - start) // step) * step)}

    def partitions(self, start: dict, end: dict) -> list[_Slice]:
        return _partitions(start["end"], end["end"], self.options)

    def read(self, partition: _Slice) -> Iterator[tuple]:
        return AttemptFeedReader(self.options).read(partition)


class AttemptFeedSource(DataSource):
    """``spark.read`` or ``spark.readStream`` with ``.format("attempt_feed")`` and
    options ``url``, ``start``, ``end`` (a stream may go without), ``step_seconds``,
    ``params`` (JSON), ``start_param``, ``end_param`` and ``transport``."""

    @classmethod
    def name(cls):
        return "attempt_feed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return AttemptFeedReader(self.options)

    def streamReader(self, schema):
        return AttemptFeedStreamReader(self.options)


def read_attempt_feed(spark, url: str, start, end=None, step_seconds: int = 86400, params: dict | None = None,
                      transport: str | None = None, start_param: str = "start", end_param: str = "end",
                      stream: bool = False):
    """Raw attempt records for ``[start, end)``, one partition per slice; with ``stream``, as time goes by."""
    spark.dataSource.register(AttemptFeedSource)
    options = {"url": url, "start": start, "end": end or "", "step_seconds": step_seconds, "params": json.dumps(params or {}),
               "start_param": start_param, "end_param": end_param, "transport": transport or ""}
    reader = spark.readStream if stream else spark.read
    return reader.format("attempt_feed").options(**{k: str(v) for k, v in options.items()}).load()
