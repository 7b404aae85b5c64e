"""The lazily built stages of one run over a delivery store.

``Stages`` ties the operators together so that a job asks for what it needs,
staged places, staged outcomes or the merged rows, and every stage is built
once per run as a DataFrame plan. Nothing is computed until an action runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from incidentlake.operators.cleaning import staged_outcomes, staged_places
from incidentlake.operators.manifest import current_data_files
from incidentlake.operators.merge import merge_incidents
from incidentlake.schemas import MIN_KEYED_ROWS
from incidentlake.sources.deliveries import Deliveries, load_deliveries


@dataclass
class Stages:
    """Staged and merged DataFrames of one delivery store."""

    deliveries: Deliveries
    min_rows: int = MIN_KEYED_ROWS
    sentinels: bool = False

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str, **options) -> "Stages":
        return cls(load_deliveries(spark, store_dir), **options)

    @cached_property
    def current_files(self) -> DataFrame:
        """The current version of every data file, built once for both kinds."""
        return current_data_files(self.deliveries)

    @cached_property
    def places(self) -> DataFrame:
        return staged_places(self.deliveries, self.min_rows, current=self.current_files)

    @cached_property
    def outcomes(self) -> DataFrame:
        return staged_outcomes(self.deliveries, self.min_rows, current=self.current_files)

    @cached_property
    def merged(self) -> DataFrame:
        return merge_incidents(self.places, self.outcomes, sentinels=self.sentinels)
