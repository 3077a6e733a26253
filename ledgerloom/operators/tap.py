"""Watching rows flow through a plan without changing them.

``tap`` attaches named aggregate metrics to a DataFrame with Spark's
``Observation``: they are computed by the same job that consumes the rows,
with no extra pass, and become available once that job has finished.
A stream's metrics are taken per micro-batch: ``tap_stream`` attaches them, and
a ``BatchMetrics`` listener logs and keeps them as the batches finish.
"""

from __future__ import annotations

import logging
from collections import deque

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.streaming import StreamingQueryListener

log = logging.getLogger(__name__)


def tap(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, observed by ``metrics`` (name -> aggregate column)."""
    observation = Observation(name)
    return df.observe(observation, *[m.alias(k) for k, m in metrics.items()]), observation


def logged(observation: Observation, name: str) -> dict:
    """The finished observation's metrics, also written to the log."""
    values = dict(observation.get)
    log.info("%s: %s", name, values)
    return values


def tap_stream(stream: DataFrame, name: str, **metrics: Column) -> DataFrame:
    """``stream`` unchanged; each micro-batch is observed under ``name``."""
    return stream.observe(name, *[m.alias(k) for k, m in metrics.items()])


class BatchMetrics(StreamingQueryListener):
    """Logs what ``tap_stream`` observed under ``name``, batch by batch.

    Register it with ``spark.streams.addListener``. ``batches`` holds the latest
    ``keep`` batches as (batch number, metrics).
    """

    def __init__(self, name: str, keep: int = 1000):
        self.name, self.batches = name, deque(maxlen=keep)

    def onQueryStarted(self, event) -> None:
        log.info("%s: stream %s started", self.name, event.name)

    def onQueryProgress(self, event) -> None:
        observed = event.progress.observedMetrics.get(self.name)
        if observed is not None:
            self.batches.append((event.progress.batchId, observed.asDict()))
            log.info("%s: batch %s: %s", self.name, *self.batches[-1])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        log.info("%s: stream ended%s", self.name, f" with {event.exception}" if event.exception else "")
