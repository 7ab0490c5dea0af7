"""Per-batch progress of streaming queries, kept for every batch.

`StreamingQuery.recentProgress` keeps only the last few batches. `ProgressRecorder` listens
to every progress event of the queries it is told about and keeps one small row per batch
(batch id, input rows, observed metrics, start time, duration); `flush` appends the rows
gathered so far to a Parquet progress table, so long runs log as they go.
"""

from __future__ import annotations

import json
import threading
import time
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS_SCHEMA = ("query_name string, run_id string, batch_id bigint, input_rows bigint, "
                   "observed_rows bigint, started_at timestamp, duration_ms bigint, metrics string")


def _parse_time(text: str) -> datetime:
    return datetime.strptime(text.replace("Z", ""), "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=timezone.utc)


class ProgressRecorder(StreamingQueryListener):
    """Collects progress rows of the named queries; register with `spark.streams.addListener`."""

    def __init__(self, query_names: set[str], metric_name: str | None = None):
        self.query_names = set(query_names)
        self.metric_name = metric_name
        self.rows: list[dict] = []
        self._pending: list[dict] = []
        self._terminated: set[str] = set()
        self._lock = threading.Lock()

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        with self._lock:
            self._terminated.add(str(event.runId))

    def onQueryProgress(self, event):
        p = event.progress
        if p.name not in self.query_names:
            return
        observed = None
        metrics = {}
        for name, row in (p.observedMetrics or {}).items():
            values = row.asDict()
            metrics[name] = {k: (int(v) if isinstance(v, (int, float)) else v) for k, v in values.items()}
            if name == self.metric_name:
                observed = values.get("rows")
        duration = (p.durationMs or {}).get("triggerExecution")
        row = {"query_name": p.name, "run_id": str(p.runId), "batch_id": int(p.batchId),
               "input_rows": int(p.numInputRows), "observed_rows": None if observed is None else int(observed),
               "started_at": _parse_time(p.timestamp), "duration_ms": None if duration is None else int(duration),
               "metrics": json.dumps(metrics)}
        with self._lock:
            self.rows.append(row)
            self._pending.append(row)

    def batches_seen(self, run_id: str) -> set[int]:
        with self._lock:
            return {r["batch_id"] for r in self.rows if r["run_id"] == run_id}

    def wait_for(self, query, timeout_s: float = 300.0) -> None:
        """Wait until the listener has every progress event of a stopped query's run.

        Events arrive in order, so the run's termination event comes after its last
        progress event. Raises TimeoutError if it does not come, as progress rows would be lost.
        """
        run_id = str(query.runId)
        deadline = time.time() + timeout_s
        while time.time() < deadline:
            with self._lock:
                if run_id in self._terminated:
                    return
            time.sleep(0.02)
        raise TimeoutError(f"no end event of streaming query {query.name} within {timeout_s:.0f} s")

    def flush(self, spark: SparkSession, path: str) -> int:
        """Append rows not yet written to the progress table at `path`."""
        with self._lock:
            pending, self._pending = self._pending, []
        if pending:
            spark.createDataFrame(pending, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        return len(pending)
