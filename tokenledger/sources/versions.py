"""Track a table's current version in metadata files next to its data, so no catalog is needed.

Each table directory has two data slots. An overwrite goes to the inactive slot and becomes visible
only once committed, so a failed write leaves the table unchanged. The version metadata also
alternates between two files, and readers use the latest valid one.
"""

import json
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from tokenledger.sources import files
from tokenledger.sources.datasets import Layout

_SLOTS = ("slot-0", "slot-1")


@dataclass(frozen=True)
class TableVersion:
    """Table version metadata. `columns` is the DDL schema, and `place` is a slot name or an external path.

    `stamp` identifies the table's contents. A source table gets a new stamp whenever its rows
    change, and a derived table carries the stamps of its upstream tables.
    """

    place: str
    columns: str
    partition_by: list[str]
    layout: Layout = Layout()
    stamp: str = ""
    number: int = 0

    @property
    def is_attached(self) -> bool:
        """Whether the data files are externally managed and must not be modified."""
        return self.place not in _SLOTS

    def path(self, table_dir: str) -> str:
        """Return the location of this version's data files for the table in `table_dir`."""
        return self.place if self.is_attached else f"{table_dir}/{self.place}"


def read_current_version(spark: SparkSession, table_dir: str) -> TableVersion | None:
    """Return the table's latest committed version, or None if there is none."""
    versions = []
    for parity in range(2):
        with suppress(json.JSONDecodeError):
            metadata = json.loads(
                files.read_text_file(spark, _version_file_path(table_dir, parity))
            )
            versions.append(
                TableVersion(
                    **metadata | {"layout": Layout(**metadata.get("layout", {}))}
                )
            )
    return max(versions, key=lambda version: version.number, default=None)


def get_inactive_slot(spark: SparkSession, table_dir: str) -> str:
    """Return the slot that the current version does not use."""
    current = read_current_version(spark, table_dir)
    return _SLOTS[current is not None and current.place == _SLOTS[0]]


def commit_version(spark: SparkSession, table_dir: str, version: TableVersion) -> None:
    """Commit `version` as the current version. Its data files must already be fully written."""
    current = read_current_version(spark, table_dir)
    version = replace(version, number=current.number + 1 if current else 0)
    files.write_text_file(
        spark,
        _version_file_path(table_dir, version.number % 2),
        json.dumps(asdict(version)),
    )


def _version_file_path(table_dir: str, parity: int) -> str:
    return f"{table_dir}/_version-{parity}.json"
