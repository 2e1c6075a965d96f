"""Streaming search: probes and picks arriving as streams against static tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..operators import search
from ..schemas import DEFAULT_DIMENSION
from .ingest import _run


def probe_stream(probes_stream: DataFrame, index: DataFrame, hits_path: str, rejects_path: str,
                 checkpoint: str, k: int = search.TOP_K, floor: float = search.TOP_K_FLOOR,
                 dim: int = DEFAULT_DIMENSION, **run) -> object:
    """Answer each arriving probe with its top-k hits; unusable probes go to a reject sink.

    The index is fixed for the run.  Each batch writes under its own
    ``batch=<id>``, so a replayed batch replaces its answers.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        verdicts = search.validate_probe_vectors(batch, dim)
        hits = search.search_top_k(index, batch, k, floor, dim)
        hits.write.mode("overwrite").parquet(f"{hits_path}/batch={batch_id}")
        verdicts.where(F.col("verdict") != "ok").write.mode("overwrite").parquet(
            f"{rejects_path}/batch={batch_id}")

    return _run(probes_stream, body, checkpoint, **run)


def pick_stream(picks_stream: DataFrame, hydrated: DataFrame, out_path: str, checkpoint: str,
                **run) -> object:
    """Resolve each arriving pick against the stored, hydrated search results."""
    def body(batch: DataFrame, batch_id: int) -> None:
        resolved = search.select_hits(batch, hydrated).select(
            "pick_id", "probe_id", "position", "estate_id", "title", "price")
        resolved.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return _run(picks_stream, body, checkpoint, **run)
