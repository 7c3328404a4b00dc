"""A manifest-based table whose named parts are replaced atomically."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pingtrail.sources.filesystem import Folder, generate_unique_name


class ManifestStore:
    """A table of immutable Parquet directories (parts). The latest manifest lists the active ones.

    A load writes only the changed parts and then commits a new manifest, so an interrupted load leaves the table
    unchanged and concurrent readers are unaffected. Directories not in the latest manifest may be expired.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def _version(self) -> int:
        return max(
            (
                int(entry.name.removesuffix(".json"))
                for entry in self._folder.entries("manifests")
            ),
            default=0,
        )

    def parts(self) -> dict[str, str]:
        """Map each active part to its directory. The result is empty before the first commit."""
        version = self._version()
        return (
            json.loads(self._folder.read_text(f"manifests/{version:08d}.json"))
            if version
            else {}
        )

    def read(self, schema: str, part_dirs: Iterable[str]) -> DataFrame:
        """Read the given part directories."""
        return self._spark.read.schema(schema).parquet(
            *(self._folder / part_dir for part_dir in part_dirs)
        )

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted directory and return its relative path."""
        part_dir = f"parts/{generate_unique_name()}"
        df.write.parquet(self._folder / part_dir)
        return part_dir

    def write_split(self, df: DataFrame) -> dict[str, str]:
        """Like ``write``, but partition by the ``part`` column and return the directory for each value."""
        base_dir = f"parts/{generate_unique_name()}"
        df.hint("rebalance", "part").write.parquet(
            self._folder / base_dir, partitionBy="part"
        )
        return {
            entry.name.removeprefix("part="): f"{base_dir}/{entry.name}"
            for entry in self._folder.entries(base_dir)
        }

    def commit(self, parts: Mapping[str, str]) -> None:
        """Commit a new manifest with ``parts`` as the complete set of active parts."""
        temp_path = f"manifests/_{generate_unique_name()}"
        self._folder.write_text(temp_path, json.dumps(parts, indent=0))
        self._folder.move(temp_path, f"manifests/{self._version() + 1:08d}.json")
