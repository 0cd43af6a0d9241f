"""Resumable batch pipeline from raw files to processed tables, features, reports and models.

Each finished stage writes a marker file with a digest of its inputs. A stage is rerun if its marker is missing
or its inputs have changed, which also invalidates every downstream stage.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlane.jobs import processing, reports, stores, training
from stormlane.session import run_concurrently
from stormlane.sources.files import StoragePath
from stormlane.sources.formats import RawFolder
from stormlane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job that reads either one raw table or the outputs of upstream stages."""

    job: Callable[..., object]
    writes: Sequence[str] = ()
    raw_table: str | None = None
    needs: Sequence[str] = ()


PROCESSING_STAGES = ("weather", "orders", "floods", "market")
STAGES = {
    "weather": Stage(processing.process_weather, [processing.WEATHER], "weather_hours"),
    "orders": Stage(processing.process_orders, [processing.ORDERS], "deliveries"),
    "floods": Stage(
        processing.process_floods,
        [processing.FLOOD_REPORTS, processing.FLOOD_PLACES],
        "flood_reports",
    ),
    "market": Stage(processing.process_market, [processing.MARKET], "market_hours"),
    "features": Stage(
        processing.build_features, [processing.FEATURES], needs=PROCESSING_STAGES
    ),
    "delays": Stage(
        reports.analyse_delays,
        ["delay_analysis", "compound_risk", "late_hotspots"],
        needs=["features"],
    ),
    "income": Stage(
        reports.analyse_income,
        ["income_analysis", "pricing_simulation"],
        needs=["features"],
    ),
    "routes": Stage(
        reports.analyse_routes,
        ["route_analysis", "flood_duration_correlation"],
        needs=["features"],
    ),
    "quality": Stage(processing.check_orders, [processing.ORDER_QUALITY], "deliveries"),
    "market_fees": Stage(
        processing.derive_market_fees, [processing.MARKET_FEES], "market_hours"
    ),
    "catalog": Stage(processing.publish_catalog, raw_table="flood_points"),
    "route_profiles": Stage(stores.refresh_route_profiles, needs=["features"]),
    "models": Stage(training.train_eta, needs=["features"]),
    "wide_models": Stage(training.train_wide_eta, needs=["features"]),
    "portable_models": Stage(training.publish_eta, needs=["models"]),
    "predictions": Stage(
        training.score_history, [training.PREDICTIONS_TABLE], needs=["models"]
    ),
}
# The other stages are opt-in. Training, for example, overwrites the models that the streaming services load.
DEFAULT_STAGES = (*PROCESSING_STAGES, "features", "delays", "income", "routes")


class BatchRun:
    def __init__(self, raw: RawFolder, out: Warehouse):
        raw.city.check_zone(raw.spark)
        self.raw = raw
        self.out = out

    def run(
        self, stages: Sequence[str] = DEFAULT_STAGES, again: bool = False
    ) -> list[str]:
        """Run the given stages, skipping finished ones unless ``again`` is set, and return the names of those run.

        Independent stages run concurrently.
        """
        pending, executed = list(stages), []
        while pending:
            ready = [
                name for name in pending if not set(STAGES[name].needs) & set(pending)
            ]
            pending = [name for name in pending if name not in ready]
            to_run = [name for name in ready if again or not self.is_finished(name)]
            run_concurrently(
                self.out.spark,
                *(functools.partial(self._run_stage, name) for name in to_run),
            )
            executed += to_run
        return executed

    def is_finished(self, name: str) -> bool:
        stage = STAGES[name]
        return (
            all(self.is_finished(upstream) for upstream in stage.needs)
            and (self._marker(name).read_text() or "").endswith(
                self._input_digest(stage)
            )
            and all(
                StoragePath(self.out.spark, self.out.table_path(table)).exists()
                for table in stage.writes
            )
        )

    def row_counts(self, stages: Sequence[str] = DEFAULT_STAGES) -> DataFrame:
        """Read back each table written by the stages and return its ``dataset`` name and ``row_count``."""

        def count_rows(table: str) -> DataFrame:
            return self.out.read(table).agg(
                F.lit(table).alias("dataset"), F.count("*").alias("row_count")
            )

        tables = [table for name in stages for table in STAGES[name].writes]
        count_dfs = run_concurrently(
            self.out.spark, *(functools.partial(count_rows, table) for table in tables)
        )
        return functools.reduce(DataFrame.union, count_dfs)

    def _run_stage(self, name: str) -> None:
        stage = STAGES[name]
        if unfinished := [
            upstream for upstream in stage.needs if not self.is_finished(upstream)
        ]:
            raise RuntimeError(
                f"Stage {name} cannot run before {', '.join(unfinished)}."
            )
        digest = self._input_digest(stage)
        log.info("Running stage %s.", name)
        self._marker(name).write_text("running")
        stage.job(*([self.raw] if stage.raw_table else []), self.out)
        self._marker(name).write_text(f"finished as {uuid.uuid4().hex} from {digest}")

    def _marker(self, name: str) -> StoragePath:
        return StoragePath(self.out.spark, f"{self.out.path}/stages/{name}")

    def _input_digest(self, stage: Stage) -> str:
        inputs = [self._marker(upstream).read_text() or "" for upstream in stage.needs]
        if stage.raw_table:
            inputs += [
                self.raw.locate(stage.raw_table).fingerprint(),
                repr(self.raw.city),
                self.out.period,
            ]
        return hashlib.sha256("\n".join(inputs).encode()).hexdigest()
