"""Model store: one subdirectory per model, containing its versions, trials and reports."""

import json
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swaymeter.learning.classifier import Classifier, ParametricClassifier
from swaymeter.learning.forest import ForestClassifier
from swaymeter.learning.knn import NeighbourClassifier
from swaymeter.learning.mllib import MllibClassifier
from swaymeter.learning.trainer import Params
from swaymeter.sources import files
from swaymeter.sources.commits import COMMIT_MARKER, AppendTable, Commits
from swaymeter.sources.sinks import write_csv

CLASSIFIERS = {
    cls.__name__: cls
    for cls in (
        ParametricClassifier,
        ForestClassifier,
        NeighbourClassifier,
        MllibClassifier,
    )
}
TRIALS_SCHEMA = (
    "trial_no int, candidate_no int, params string, cv_accuracy double, error string"
)


@dataclass(frozen=True)
class Card:
    """Metadata for a saved model. ``finished`` is false for a checkpoint of a running search."""

    params: Params
    cv_accuracy: float | None
    features: list[str]
    windows: str
    tried: int = 0
    finished: bool = True
    classifier: str | None = None
    version: str | None = None


class ModelSlot:
    """Versioned storage for one named model. Saving adds a version; the latest committed version is current.

    Consecutive versions that use the same table, such as a k-NN model's training windows, share one copy of it.
    """

    def __init__(self, spark: SparkSession, model_dir: str, name: str):
        self.spark, self.name = spark, name
        self.folder = f"{model_dir}/{name}"
        self.cards = Commits(spark, f"{self.folder}/cards")
        self.reports = Commits(spark, f"{self.folder}/reports")
        self._versions = Commits(spark, f"{self.folder}/versions")
        self._tables = Commits(spark, f"{self.folder}/tables")
        self._shared: tuple[DataFrame, str] | None = None

    @classmethod
    def all_in(cls, spark: SparkSession, model_dir: str) -> list["ModelSlot"]:
        """List the slots in ``model_dir`` that have a saved model, ignoring other files."""
        names = {
            marker.split("/")[-4]
            for marker in files.find(spark, model_dir, f"*/cards/*/{COMMIT_MARKER}")
        }
        return [cls(spark, model_dir, name) for name in sorted(names)]

    def card(self) -> Card | None:
        latest = self.cards.latest()
        return latest and Card(
            **json.loads(files.read_text(self.spark, f"{latest}/card.json"))
        )

    def save(self, card: Card, model: Classifier | None = None) -> Card:
        """Save a model and its card. Without ``model``, save a new card for the version that ``card`` references."""
        if model is not None:
            version_path = self._versions.add(
                partial(model.store_version, self.spark, share=self._share)
            )
            card = replace(
                card,
                classifier=type(model).__name__,
                version=version_path.rsplit("/", 1)[1],
            )
        self.cards.add(
            lambda path: files.write_text(
                self.spark, f"{path}/card.json", json.dumps(asdict(card))
            )
        )
        return card

    def _share(self, table: DataFrame) -> str:
        """Write the table unless it matches the previous one, and return its path relative to a version directory.

        Shared tables are stored outside the version directories so that no version depends on another.
        """
        if self._shared is None or not table.sameSemantics(self._shared[0]):
            self._shared = (
                table,
                self._tables.add(table.write.parquet).rsplit("/", 1)[1],
            )
        return f"../../tables/{self._shared[1]}"

    def load(self) -> Classifier:
        if (card := self.card()) is None:
            raise FileNotFoundError(f"no model is saved in {self.folder}")
        return CLASSIFIERS[card.classifier].restore(
            self.spark, f"{self._versions.folder}/{card.version}"
        )

    def trials(self, fingerprint: str) -> AppendTable:
        """Return the trial log for the windows and folds identified by ``fingerprint``."""
        return AppendTable(
            self.spark, f"{self.folder}/trials/{fingerprint}", TRIALS_SCHEMA
        )


def write_report(reports: Commits, tables: dict[str, DataFrame]) -> str:
    """Commit a report made up of small tables, writing each as a single CSV file with a header."""

    def write_tables(path: str) -> None:
        for name, table in tables.items():
            write_csv(table.repartition(1), f"{path}/{name}")

    return reports.add(write_tables)
