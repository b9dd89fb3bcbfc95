"""Reporting of model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from tonnewise.sources.datasets import write_documents
from tonnewise.sources.folders import resolve_output_folder

log = logging.getLogger(__name__)


def report_scores(scores: DataFrame, model_name: str, output: str | None) -> None:
    """Write a model's single row of metrics as a JSON document and log it."""
    written_df = write_documents(
        scores,
        resolve_output_folder(scores.sparkSession, output, f"{model_name}_scores"),
    )
    log.info("%s: %s", model_name, written_df.first().asDict())
