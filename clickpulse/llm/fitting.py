"""Fitting a model to a bounded sample in one Spark task."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickpulse.llm.worker_memory import return_freed_memory


def fit_in_task(sample: DataFrame, fit: Callable[[list[dict]], object]) -> object:
    """``fit`` of the sample's rows, run on an executor, so that the texts never reach the driver.

    ``sample`` must be bounded. Without rows, ``fit`` gets an empty list.
    """

    def run(batches):
        import pyarrow as pa

        model = pickle.dumps(fit([row for batch in batches for row in batch.to_pylist()]))
        return_freed_memory()
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([])
