"""Maintenance for published tables: small-file compaction and cleanup of unreferenced folders."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from reelreport.sources.store import WRITE_PREFIX, Snapshot, TableStore

MAX_FOLDERS = 8


def compact(snapshot: Snapshot, max_folders: int = MAX_FOLDERS) -> Snapshot:
    """Compact the small folders of each table that has more than ``max_folders`` of them.

    A folder larger than all smaller ones combined is skipped. This limits write amplification:
    a row is rewritten only when its folder at least doubles in size.
    """
    for name, table in snapshot.tables.items():
        if len(table.parts) <= max_folders:
            continue
        sizes = {
            part.folder: snapshot.store.folder.bytes_in(part.folder)
            for part in table.parts
        }
        small_parts = sorted(table.parts, key=lambda part: sizes[part.folder])
        while small_parts and 2 * sizes[small_parts[-1].folder] > sum(
            sizes[part.folder] for part in small_parts
        ):
            small_parts.pop()
        if len(small_parts) > max_folders:
            df = snapshot.holding(name, small_parts).read(name)
            retained = snapshot.holding(
                name, [part for part in table.parts if part not in small_parts]
            )
            snapshot = retained.append(
                name, df if table.clustered else df.hint("rebalance")
            )
    return snapshot


def vacuum_superseded_folders(store: TableStore, keep_versions: int) -> list[str]:
    """Delete and return the folders written by ``store`` that no retained version references.

    This covers everything a long-running stream accumulates. Folders from earlier runs are never
    deleted here; use ``find_unused_folders`` to list them.
    """
    return store.remove_own_folders(
        sparing=_iter_referenced_folders(store, keep_versions)
    )


def find_unused_folders(
    store: TableStore, keep_versions: int, older_than: timedelta
) -> list[str]:
    """List the data folders that no retained version references, for a retention job to delete.

    ``older_than`` must exceed the longest job's runtime, as a running job's folders are not yet
    published.
    """
    referenced = set(_iter_referenced_folders(store, keep_versions))
    candidates = store.folder.find(f"*/{WRITE_PREFIX}*", older_than)
    return [
        store.folder.path_of(folder)
        for folder in candidates
        if folder not in referenced
    ]


def _iter_referenced_folders(store: TableStore, keep_versions: int) -> Iterator[str]:
    if keep_versions < 1:
        raise ValueError("the newest version must be kept")
    latest_version = store.latest().version
    for version in range(
        max(0, latest_version - keep_versions) + 1, latest_version + 1
    ):
        yield from store.at(version).all_folders()
