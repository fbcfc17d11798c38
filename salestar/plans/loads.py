"""Bring landed files into a stored star, run after run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salestar.plans.star import Star, load_star, refresh_star
from salestar.sources.landing import StagingArea
from salestar.sources.tables import TableStore


def load_landed_files(lines: DataFrame, store: TableStore) -> Star:
    """Stage the files of ``lines`` that ``store`` has not seen, and refresh its star with their rows.

    Meant to run again and again on one store.  Rows count as applied only once the whole
    star is refreshed: after a stop, the next run applies them again, and the stored
    maximum keys keep out what had already arrived.  A run without new files changes nothing.
    """
    staging = StagingArea(store.spark, store.path("_staging"))
    staging.stage(lines)
    pending = staging.pending_loads()
    if not pending:
        return load_star(store)
    star = refresh_star(staging.staged(pending), store)
    staging.mark_applied(pending)
    return star
