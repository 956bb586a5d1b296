"""Status log for multi-stage runs, used to resume an interrupted run."""

import json
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil.functions.aggregates import row_count
from fulfil.jobs.outputs import Outputs
from fulfil.sources.snapshots import Snapshots
from fulfil.sources.storage import Location

logger = logging.getLogger(__name__)

_COMPLETE_MARKER = "_COMPLETE"

RowCounts = dict[str, int]


class RunLog:
    """Records each stage status change as a numbered JSON entry under ``<out>/run_log``.

    An incomplete run is resumed only if the ``fingerprint`` of its inputs and settings matches,
    which prevents mixing outputs built from different data.
    """

    def __init__(self, out: Location, fingerprint: str):
        self.out = out
        runs = (out / "run_log").glob("run-*")
        if (
            runs
            and runs[-1].name.endswith(fingerprint)
            and not (runs[-1] / _COMPLETE_MARKER).exists()
        ):
            self.folder = runs[-1]
        else:
            self.folder = out / "run_log" / f"run-{len(runs) + 1:06d}-{fingerprint}"

    def stage(self, name: str, job: Callable[[Location], RowCounts]) -> Location:
        """Run a stage unless it already finished in this run, and return its output folder.

        ``job`` must write to the folder it receives and return the ``row_counts`` of its outputs.
        """
        if version_markers := (self.folder / name).glob("v*"):
            logger.info("%s: already finished", name)
            return self.out / name / version_markers[0].name
        self._record(name, status="started")
        try:
            with Snapshots(self.out / name).publish() as snapshot_folder:
                counts = job(snapshot_folder)
        except Exception as error:
            self._record(name, status="failed", error=str(error))
            raise
        self._record(name, status="finished", output=snapshot_folder.path, rows=counts)
        (self.folder / name / snapshot_folder.name).touch()
        return snapshot_folder

    def complete(self) -> None:
        (self.folder / _COMPLETE_MARKER).touch()

    def _record(self, name: str, **entry: object) -> None:
        logger.info("%s: %s", name, entry)
        sequence_number = len((self.folder / name).glob("*.json")) + 1
        (self.folder / name / f"{sequence_number:03d}.json").write_text(
            json.dumps(entry) + "\n"
        )


def row_counts(outputs: Outputs) -> RowCounts:
    counts = [output.agg(F.lit(name), row_count()) for name, output in outputs.items()]
    return dict(reduce(DataFrame.union, counts).collect())
