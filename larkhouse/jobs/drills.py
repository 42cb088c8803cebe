"""Idempotency and recovery checks that run the loads on real data, isolated from the production tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from larkhouse.errors import VerificationFailure
from larkhouse.jobs import bronze, build
from larkhouse.jobs.warehouse import Warehouse
from larkhouse.operators.frames import union_by_name
from larkhouse.operators.parity import compare_checksums
from larkhouse.plans.models import Models
from larkhouse.plans.quality import fingerprint_enriched
from larkhouse.schemas import DETECTION_KEY
from larkhouse.session import run_concurrently
from larkhouse.sources.literals import create_local_df
from larkhouse.sources.loads import merge_snapshot
from larkhouse.sources.scratch import scratch_scope
from larkhouse.sources.tables import save_table


def check_idempotent(
    step: Callable[[], object], compute_fingerprint: Callable[[], Row]
) -> tuple[Row, Row]:
    """Rerun a completed step and return the fingerprints before and after. Raises if they differ."""
    before = compute_fingerprint()
    step()
    after = compute_fingerprint()
    if before != after:
        raise VerificationFailure(f"a rerun changed the table from {before} to {after}")
    return before, after


def verify_incremental_rerun(
    spark: SparkSession, models: Models, as_of: datetime, report_folder: str
) -> DataFrame:
    """Build and test all models in a scratch warehouse, then verify that an incremental rerun is idempotent.

    Use this to validate a proposed change. The scratch tables are dropped afterwards. Data test failures
    do not fail the check; the test results are saved to the table ``<report_folder>/rerun_data_tests``.
    """
    with scratch_scope(spark) as folder:
        scratch_warehouse = Warehouse(spark, folder, models.rules)
        build.build_models(scratch_warehouse, models, as_of)

        def check_rerun() -> tuple[Row, Row]:
            return check_idempotent(
                lambda: build.update_enriched(
                    scratch_warehouse.enriched, models, as_of
                ),
                lambda: fingerprint_enriched(scratch_warehouse.enriched.read()).first(),
            )

        def run_tests() -> None:
            save_table(
                build.stored_test_results(scratch_warehouse, models, as_of=None),
                f"{report_folder}/rerun_data_tests",
            )

        (before, after), _ = run_concurrently(spark, check_rerun, run_tests)
    return create_local_df(
        spark,
        [("first", *before), ("rerun", *after)],
        "run_name string, n bigint, chk decimal(38,0)",
    )


def repair_drill(source: DataFrame, corrupted: DataFrame, folder: str) -> DataFrame:
    """Write a corrupted or stale copy of the bronze detections under ``folder`` and merge ``source`` into it twice.

    Returns merge metrics per device and ``run_no``: the first merge must repair the copy, and the second
    must be a no-op. Raises if the repaired copy differs from the source.
    """
    warehouse = Warehouse(source.sparkSession, f"{folder}/repair_drill")
    target = warehouse.bronze["detections"]
    target.replace(corrupted)
    run_reports = []
    for run_no in (1, 2):
        report = bronze.with_rows_after(
            merge_snapshot(target, source, DETECTION_KEY), target
        )
        metrics = report.selectExpr(
            "device_id",
            f"{run_no} AS run_no",
            "inserted",
            "updated",
            "deleted",
            "rows_after",
        )
        run_reports.append(warehouse.record(f"run_{run_no}", metrics))
    if not compare_checksums(source, target.read()).first().agree:
        raise VerificationFailure(
            f"{target.path} still differs from its source after two merges"
        )
    return union_by_name(run_reports)
