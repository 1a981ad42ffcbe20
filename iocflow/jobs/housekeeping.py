"""List obsolete workspace paths that no job will read again.

Jobs never delete earlier output. An external retention policy can use this list to do so safely.
"""

from iocflow.sources.files import FixedPathTable, StoragePath, VersionedPath
from iocflow.streaming.rollups import ROLLUPS
from iocflow.workspace import Workspace


def superseded(workspace: Workspace, keep: int = 1) -> list[StoragePath]:
    """Return superseded table versions and streaming table parts that have already been compacted.
    Each table's last ``keep`` superseded versions are excluded, as readers may still be using them.
    """
    versioned_tables = [
        workspace.store,
        workspace.ledger,
        workspace.scored,
        workspace.firewall,
        workspace.dashboard,
        *map(FixedPathTable, workspace.archive.children()),
        *map(VersionedPath, workspace.table("").children()),
    ]
    expired_versions = [
        version
        for table in versioned_tables
        for version in table.superseded()[: -keep or None]
    ]
    compacted_parts = [
        part for rollup in ROLLUPS.values() for part in rollup.merged_away(workspace)
    ]
    return expired_versions + compacted_parts
