"""Keep or drop whole documents by lists of doc_id, without moving texts where the list is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most ids in a broadcast, some 30 MB; longer lists are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents with a table that has each doc_id at most once. The table must be cheap to count."""
    small = ids.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    ids = F.broadcast(ids) if small else ids
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), how)
