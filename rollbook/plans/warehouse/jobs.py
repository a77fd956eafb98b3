"""Jobs that set up and maintain the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.plans.warehouse import orphans, upkeep
from rollbook.sources.publishing import OutputFolder, Run
from rollbook.sources.schemas import AUDIT_TRAIL, STORED_TABLES
from rollbook.sources.tables import Tables, create_empty_table, open_tables


def bootstrap_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the eight stored tables, load them from the exports and register them as SQL views.

    The audit trail starts empty. Every run is a full reload and fails if an export has a missing
    column or a type mismatch. Returns a column profile of each new table.
    """
    exports = Tables(spark, open_tables(spark, input_dir).exports, {})
    source_tables = {
        spec.name: exports[spec.name]
        for spec in STORED_TABLES
        if spec is not AUDIT_TRAIL
    }
    for name in source_tables:
        exports.verify(name)
    outputs = {
        **source_tables,
        AUDIT_TRAIL.name: create_empty_table(spark, AUDIT_TRAIL.schema),
    }
    published_tables = OutputFolder(spark, "bootstrap_tables", output_dir).publish(
        {"input": exports.exports}, exports, outputs
    )
    published_tables.create_views(*outputs)
    return upkeep.profile_columns(published_tables)


def compact_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Compact each stored or published table into its own single directory without changing any rows.

    Versions share files with the exports and with each other, and each append adds a directory. After compaction,
    the latest version depends only on its own files and the feeds. Returns each table's row count and previous
    directory count.
    """
    run = Run(spark, "compact_tables", input_dir, output_dir, run_time)
    if not run.finished:
        table_names = sorted(
            {spec.name for spec in STORED_TABLES}
            | run.inputs.published.keys() - {"compacted_tables"}
        )
        copies = {name: run.inputs.annotated(name) for name in table_names}
        run.publish(
            {**copies, "compacted_tables": upkeep.sizes(run.inputs, table_names)}
        )
    return run.outputs["compacted_tables"]


def renumber_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Assign new gapless IDs to all registrations and cascade them to the exam results.

    Rewrites ``registration`` and ``exam_results``. Returns the old-to-new ID mapping with result counts.
    """
    run = Run(
        spark,
        "renumber_registrations",
        input_dir,
        output_dir,
        run_time,
        start=start,
        step=step,
    )
    if not run.finished:
        run.publish(
            upkeep.renumber_registrations(
                run.inputs["registration"], run.inputs["exam_results"], start, step
            )
        )
    return upkeep.build_id_mapping(
        run.outputs.last_written("registration"), run.outputs["exam_results"]
    )


def quarantine_orphans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Restore referential integrity by quarantining orphaned rows and all rows that depend on them.

    Rewrites the stored tables and appends the full removed rows to ``quarantined_<table>``. Returns each quarantined
    row's table name, ID and distance from a missing parent in foreign key hops.
    """
    run = Run(spark, "quarantine_orphans", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(orphans.quarantine(run.inputs))
    return orphans.read_last_quarantined(run.outputs)
