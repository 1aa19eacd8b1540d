"""Storage locations of the bronze, silver and gold tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wattshed.sources import files
from wattshed.sources.tables import Table

LAYER_NAMES = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Layers:
    """The three medallion tables and their streaming checkpoints, under one root path.

    ``elsewhere`` overrides the path of any layer that is stored outside the root.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    @property
    def bronze(self) -> Table:
        return self.table("bronze")

    @property
    def silver(self) -> Table:
        return self.table("silver")

    @property
    def gold(self) -> Table:
        return self.table("gold")

    def table(self, name: str) -> Table:
        """Return the table for the layer ``name``."""
        return Table(
            self.spark,
            self.elsewhere.get(name, files.join(self.root, name)),
            self.format,
        )

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes ``name``."""
        return files.join(self.root, "checkpoints", name)

    def snapshots(self) -> dict[str, DataFrame]:
        """Read the current contents of each existing layer, keyed by layer name."""
        return {
            name: self.table(name).read()
            for name in LAYER_NAMES
            if self.table(name).exists()
        }
