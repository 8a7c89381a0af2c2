"""The whole job: CSV exports -> clean events and metrics -> user features -> segments.

Each stage reads only the previous stage's written tables, so any stage can
be run alone (``stages=("features",)``) and gives the same outputs as a full
run.  The summary row is also upserted into the metrics document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans.features_stage import build_user_features
from shopflow.plans.ingest import IngestLayout, ingest_csv_exports
from shopflow.plans.segment_stage import SegmentLayout, segment_users
from shopflow.schema import MODEL_FEATURES, N_SEGMENTS
from shopflow.session import materialize
from shopflow.sources.metrics_store import read_metrics_document

STAGES = ("ingest", "features", "segment")


def job_layout(work_root: str) -> dict[str, str]:
    base = work_root.rstrip("/")
    return {"ingest": f"{base}/ingest", "features": f"{base}/user_features", "segment": f"{base}/segmentation"}


def run_all_stages(
    spark: SparkSession,
    csv_root: str,
    work_root: str,
    stages: Sequence[str] = STAGES,
    features_method: str = "by_source",
) -> DataFrame:
    """Run the selected stages in order and return the job summary row.

    The job checks that CSV exports exist before any stage runs, and fails
    when there is none.
    """
    from shopflow.sources.csv_exports import choose_exports

    choose_exports(spark, csv_root)
    paths = job_layout(work_root)
    ingest = IngestLayout(paths["ingest"])
    for stage in stages:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}")
    if "ingest" in stages:
        ingest_csv_exports(spark, csv_root, ingest.root)
    if "features" in stages:
        build_user_features(spark, ingest.clean, paths["features"], method=features_method)
    if "segment" in stages:
        segment_users(spark, paths["features"], SegmentLayout(paths["segment"]).root, metrics_path=ingest.metrics)
    doc = read_metrics_document(spark, ingest.metrics)
    try:
        n_seg = spark.read.parquet(SegmentLayout(paths["segment"]).segments).count()
    except AnalysisException:
        n_seg = None
    summary = doc.select(
        "total_events",
        "unique_users",
        F.lit(n_seg).cast("bigint").alias("users_segmented"),
        F.lit(N_SEGMENTS).cast("int").alias("n_segments"),
        F.array(*[F.lit(f) for f in MODEL_FEATURES]).alias("feature_names"),
    )
    return materialize(summary)
