"""Reusable compositions of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronolink.operators.links import resolve_links
from chronolink.operators.reports import links_per_year
from chronolink.operators.snapshots import snapshots_from_revisions


def links_per_year_of_revisions(revisions: DataFrame) -> DataFrame:
    """Resolved link rows per snapshot year of flat revisions ``(id, title, revision_id, ts, text)``."""
    return links_per_year(resolve_links(snapshots_from_revisions(revisions)))
