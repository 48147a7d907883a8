"""Fitted models that can be sent to tasks."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from leadlake.session import work_root


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """``pipeline`` fitted to ``rows``, without the summary of its training.

    A summary holds the session, which can't be serialized once any query in it has been observed. The model is
    stored below the shared checkpoint folder and read back, which leaves the summary out.
    """
    folder = work_root(rows.sparkSession, "model")
    pipeline.fit(rows).save(folder)
    return PipelineModel.load(folder)
