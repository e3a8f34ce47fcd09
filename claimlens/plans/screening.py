"""Resumable end-to-end screening pipeline with per-stage checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from claimlens import schema as S
from claimlens.detectors.training import Settings
from claimlens.operators.itemsets import MIN_CONFIDENCE, MIN_SUPPORT
from claimlens.operators.referrals import MIN_VOTES
from claimlens.plans.charts import run_charts
from claimlens.plans.features import run_features
from claimlens.plans.loading import run_export_load
from claimlens.plans.mining import run_mining
from claimlens.plans.preprocessing import run_typed_export
from claimlens.plans.reporting import log
from claimlens.plans.scoring import run_referrals, run_scoring
from claimlens.plans.validation import run_validation
from claimlens.scratch import scratch_scope
from claimlens.session import run_concurrently
from claimlens.sources import files
from claimlens.sources.exports import load_export_lines
from claimlens.sources.locations import (
    LocationLike,
    truncate_if_exists,
    resolve_location,
)

# Stages in execution order, mapped to their upstream dependencies.
STAGE_INPUTS = {
    "export": (),
    "features": ("export",),
    "rules": ("export",),
    "scores": ("features",),
    "validation": ("scores",),
    "charts": ("export", "scores", "validation"),
}

# Independent branches that run concurrently after the export stage.
BRANCHES = (("features", "scores", "validation", "charts"), ("rules",))

# Output paths relative to the run folder: Parquet for full tables, CSV for human-readable reports.
OUTPUT_NAMES = {
    "export": "export",
    "summaries": "summaries",
    "quarantine": "quarantine.csv",
    "features": "features",
    "history": "patient_histories.csv",
    "rules": "rules.csv",
    "scores": "scores",
    "distributions": "distributions",
    "referrals": "referrals.csv",
    "validation": "validation.csv",
    "charts": "charts",
}


@dataclass(frozen=True)
class ScreeningPipeline:
    """A pipeline that reads ``source`` and writes referrals, rules and charts to ``folder``.

    ``source`` is the raw claims table if ``is_raw``, manually saved CSV files or a table of their
    lines if ``is_hand_saved``, and otherwise a clean export with optional labels.
    ``history_order`` numbers feature rows in patient history order and also writes a sorted CSV.

    Each stage writes a marker file when it starts and another when it finishes. A later attempt
    skips a stage only if it finished with the same source and stage configuration, and no upstream
    stage has been restarted since.
    """

    spark: SparkSession
    source: LocationLike
    folder: str
    is_raw: bool = False
    settings: Settings = Settings()
    exclude_drgs: Sequence[str] = ()
    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE
    min_votes: int = MIN_VOTES
    distributions: bool = True
    is_hand_saved: bool = False
    history_order: bool = False

    @property
    def stages(self) -> list[str]:
        """The stages of this run, in execution order."""
        needs_export = self.is_raw or self.is_hand_saved
        return [stage for stage in STAGE_INPUTS if needs_export or stage != "export"]

    @property
    def export(self) -> LocationLike:
        """The location of the typed claims to screen."""
        return self.output("export") if "export" in self.stages else self.source

    def output(self, name: str) -> str:
        """Return the output path for a key in ``OUTPUT_NAMES``."""
        return f"{self.folder}/{OUTPUT_NAMES[name]}"

    def run(self, until: str = "charts") -> None:
        """Run all unfinished stages up to and including ``until``."""
        attempt = self._next_attempt()
        finished = self.finished()
        selected_stages = self.stages[: self.stages.index(until) + 1]

        def run_sequentially(stages: Sequence[str]) -> None:
            for stage in stages:
                if stage in finished:
                    log.info("Stage %s has already finished.", stage)
                elif stage in selected_stages:
                    self._attempt(stage, attempt)

        run_sequentially(["export"])
        run_concurrently(
            self.spark, *(partial(run_sequentially, branch) for branch in BRANCHES)
        )

    def run_stage(self, stage: str) -> None:
        """Run one stage even if it has already finished, invalidating its downstream stages."""
        if stage not in self.stages:
            raise ValueError(
                f"{stage} is not one of the stages {', '.join(self.stages)}"
            )
        unmet_dependencies = [
            name for name in self._inputs(stage) if name not in self.finished()
        ]
        if unmet_dependencies:
            raise RuntimeError(
                f"stage {stage} needs {', '.join(unmet_dependencies)} to finish first"
            )
        self._attempt(stage, self._next_attempt())

    def finished(self) -> dict[str, int]:
        """Map each stage with up-to-date output to the attempt that produced it."""
        latest_attempts = {stage: attempt for attempt, stage in self._starts()}
        finished = {}
        for stage in self.stages:
            attempt = latest_attempts.get(stage, 0)
            marker_path = self._record(attempt, stage, "finished")
            if (
                all(
                    finished.get(name, attempt + 1) <= attempt
                    for name in self._inputs(stage)
                )
                and files.exists(self.spark, marker_path)
                and files.read_text(self.spark, marker_path) == self._description(stage)
            ):
                finished[stage] = attempt
        return finished

    def _inputs(self, stage: str) -> list[str]:
        return [name for name in STAGE_INPUTS[stage] if name in self.stages]

    def _description(self, stage: str) -> str:
        stage_configs = {
            "export": [self.is_hand_saved],
            "features": [sorted(self.exclude_drgs), self.history_order],
            "rules": [self.min_support, self.min_confidence],
            "scores": [self.settings, self.min_votes, self.distributions],
        }
        return f"{resolve_location(self.source)}\n{stage_configs.get(stage, [])}\n"

    def _record(self, attempt: int, stage: str, event: str) -> str:
        return f"{self.folder}/progress/{attempt:06d}.{stage}.{event}"

    def _starts(self) -> list[tuple[int, str]]:
        paths = files.find(self.spark, f"{self.folder}/progress", "*.started")
        filename_parts = (path.rsplit("/", 1)[1].split(".") for path in paths)
        return [(int(attempt), stage) for attempt, stage, _ in filename_parts]

    def _next_attempt(self) -> int:
        return 1 + max((attempt for attempt, _ in self._starts()), default=0)

    def _attempt(self, stage: str, attempt: int) -> None:
        log.info("Stage %s starts in attempt %d.", stage, attempt)
        description = self._description(stage)
        files.write_new_text(
            self.spark, self._record(attempt, stage, "started"), description
        )
        with scratch_scope(self.spark):
            self._produce(stage)
        files.write_new_text(
            self.spark, self._record(attempt, stage, "finished"), description
        )

    def _produce(self, stage: str) -> None:
        spark = self.spark
        output = self.output
        export = self.export
        match stage:
            case "export" if self.is_hand_saved:
                run_export_load(
                    load_export_lines(spark, self.source), export, output("quarantine")
                )
            case "export":
                run_typed_export(spark, self.source, export, output("summaries"))
            case "features":
                history_path = output("history") if self.history_order else None
                run_features(
                    spark,
                    export,
                    output("features"),
                    self.exclude_drgs,
                    listing=history_path,
                )
                if not history_path:
                    truncate_if_exists(spark, output("history"))
            case "rules":
                run_mining(
                    spark,
                    export,
                    output("rules"),
                    self.min_support,
                    self.min_confidence,
                )
            case "scores":
                results = run_scoring(
                    spark,
                    output("features"),
                    output("scores"),
                    distributions_folder=(
                        output("distributions") if self.distributions else None
                    ),
                    settings=self.settings,
                )
                run_referrals(results, output("referrals"), self.min_votes)
            case "validation":
                run_validation(spark, output("scores"), output("validation"))
            case "charts":
                is_labelled = (
                    S.LABEL in resolve_location(output("scores")).read(spark).columns
                )
                report_path = output("validation") if is_labelled else None
                run_charts(
                    spark, export, output("scores"), report_path, output("charts")
                )
