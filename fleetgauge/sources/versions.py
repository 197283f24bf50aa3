"""Resolve the directory layout of a keyed table: ``version=<number>/kind=<kind>/<day or hour>``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetgauge.sources import files

# Version kinds: a full table snapshot, fully compacted partitions, or a delta of changed rows.
WHOLE = "kind=whole"
COMPACTED = "kind=compacted"
CHANGES = "kind=changes"
# A trim version holds what remains of the oldest retained partition and drops all earlier ones.
TRIMMED_MARKER = "kind=trimmed"


@dataclass(frozen=True)
class _Version:
    path: str
    kind: str
    folders: list[str]

    def path_of(self, partition: str) -> str:
        return f"{self.path}/{self.kind}/{partition}"


class VersionListing:
    """A point-in-time listing of a table's version directories."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        names = files.list_child_names(spark, table, "version=*")
        version_ids = sorted(int(name.removeprefix("version=")) for name in names)
        self.paths = [f"{table}/version={version_id}" for version_id in version_ids]
        self.next_name = f"version={max(version_ids, default=0) + 1}"
        self._since_whole: list[_Version] = []
        for path in reversed(self.paths):
            for kind in files.list_child_names(spark, path):
                partitions = files.list_child_names(spark, f"{path}/{kind}")
                self._since_whole.insert(0, _Version(path, kind, partitions))
                if kind == WHOLE:
                    return

    def layers(self) -> dict[str, list[str]]:
        """Map each day or hour partition to its base and delta paths, oldest first."""
        layers: dict[str, list[str]] = {}
        for version in self._since_whole:
            if version.kind == TRIMMED_MARKER:
                layers = {
                    name: layers[name] for name in layers if name > version.folders[0]
                }
            for partition in version.folders:
                prior_paths = (
                    layers.get(partition, []) if version.kind == CHANGES else []
                )
                layers[partition] = [*prior_paths, version.path_of(partition)]
        return layers

    def changed(self, min_versions: int = 1) -> list[str]:
        """List all paths of partitions with uncompacted upserts and ``min_versions`` or more paths."""
        upserted = (
            paths for paths in self.layers().values() if f"/{CHANGES}/" in paths[-1]
        )
        return [
            path for paths in upserted if len(paths) >= min_versions for path in paths
        ]

    def obsolete(self) -> list[str]:
        """List the versions, and partitions within active versions, that no new query will read."""
        referenced = {path for paths in self.layers().values() for path in paths}
        trim_cutoff = ""
        for version in reversed(self._since_whole):
            if version.kind == TRIMMED_MARKER and version.folders[0] > trim_cutoff:
                trim_cutoff = version.folders[0]
                referenced.add(version.path_of(trim_cutoff))
        active = {path.rsplit("/", 2)[0] for path in referenced}
        # Retain these even when empty: the snapshot supersedes older rows, and the latest version
        # prevents version numbers from being reused.
        active.update(
            version.path for version in self._since_whole if version.kind == WHOLE
        )
        active.update(self.paths[-1:])
        partitions = [
            v.path_of(p)
            for v in self._since_whole
            if v.path in active
            for p in v.folders
        ]
        referenced |= active
        return [path for path in (*self.paths, *partitions) if path not in referenced]
