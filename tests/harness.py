"""Test harness for streaming jobs, with input setup, restarts and fault injection."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from tallyweir.folders import Folder
from tallyweir.streaming.settings import StreamSettings
from tests.compare import rows
from tests.tables import build_input_rows, write_parquet_file


class Harness:
    """Writes input files and restarts a streaming job to process the available data."""

    def __init__(self, spark, folder, job_class, *extra, **settings):
        self.inbox, self.next_offset = folder / "in", 0
        self.inbox.mkdir(parents=True, exist_ok=True)
        defaults = {
            "app_id": f"App-{uuid.uuid4().hex}",
            "input": str(self.inbox),
            "output": str(folder / "out"),
            "state": str(folder / "state"),
            "start_position": "earliest",
        }
        self.job = job_class(spark, StreamSettings(**defaults | settings), *extra)

    def add_rows(self, log_rows):
        write_parquet_file(
            self.inbox / f"{uuid.uuid4().hex}.parquet", self.job.input_schema, log_rows
        )
        return self

    def add(self, *events, partition=0):
        self.add_rows(build_input_rows(events, partition, self.next_offset))
        self.next_offset += len(events)
        return self

    def run(self, *columns):
        self.query = self.job.catch_up()
        return rows(self.job.result(), *columns)

    def crash(self, monkeypatch, after_writes):
        """Run the job and inject a failure right after ``after_writes`` committed writes."""
        original_write = Folder.write_json
        completed_writes = []

        def write_then_fail(folder, *args, **kwargs):
            if len(completed_writes) < after_writes:
                original_write(folder, *args, **kwargs)
                completed_writes.append(folder)
            if len(completed_writes) >= after_writes:
                raise OSError("injected crash")

        expected_failure = pytest.raises(StreamingQueryException, match="injected")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(Folder, "write_json", write_then_fail)
            self.run()

    def state_rows(self):
        return [
            operator.numRowsTotal for operator in self.query.lastProgress.stateOperators
        ]
