"""Jobs that build the full warehouse."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.jobs.raw_tables import load_raw_tables_from_dir
from claimloom.jobs.warehouse import TABLES, Warehouse
from claimloom.parameters import Parameters
from claimloom.plans.model import LAYERS
from claimloom.quality.suite import TESTED_LAYERS, run_and_record_tests
from claimloom.sources.store import TableStore
from claimloom.sources.tables import create_local_dataframe


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layers: Sequence[str] = tuple(LAYERS),
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Build and test staging, intermediate and marts; return row and test counts per dataset.

    Each layer is published as soon as it is built, followed by its report in ``tests/<layer>``.
    Test failures don't stop the build. A layer built on its own reads the stored upstream layers.
    Parameters and coefficients default to those saved in the output directory.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(
            f"unknown layers {sorted(unknown_layers)}; choose from {list(LAYERS)}"
        )
    store = TableStore(spark, output_dir)
    source_store = TableStore(spark, data_dir)
    warehouse = Warehouse(store, source_store, parameters, coefficients)
    test_results = warehouse.build_layers(layers, publish_each=True)
    row_counts = {
        test.dataset: test.rows_checked for test in test_results if test.column_name
    }
    test_counts = Counter(test.dataset for test in test_results)
    failure_counts = Counter(test.dataset for test in test_results if not test.passed)
    report_rows = [
        (
            dataset,
            layer,
            row_counts[dataset],
            test_counts[dataset],
            failure_counts[dataset],
        )
        for layer in layers
        for dataset in LAYERS[layer]
    ]
    schema = "dataset string, layer string, row_count bigint, tests_run bigint, tests_failed bigint"
    return create_local_dataframe(spark, report_rows, schema)


def build_marts_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Load the source files, build and test every layer, and return the marts' control totals.

    Raw tables, rejected records, marts and test reports are published together at the end.
    """
    store = TableStore(spark, output_dir)
    load_raw_tables_from_dir(store, data_dir)
    warehouse = Warehouse(store, store, parameters, coefficients)
    run_and_record_tests(store, "raw", warehouse.model, TESTED_LAYERS["raw"])
    warehouse.build_layers(LAYERS, publish_each=False)
    return warehouse.control_totals()


def resume_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    parameters: Parameters | None = None,
    coefficients: DataFrame | None = None,
) -> DataFrame:
    """Resume an interrupted build and report each mart as 'reused' or 'built'.

    A mart is reused only if it was built from the same input files and settings.
    """
    store = TableStore(spark, output_dir)
    source_store = TableStore(spark, data_dir)
    warehouse = Warehouse(store, source_store, parameters, coefficients)
    built_datasets = build_stale_marts(warehouse)
    action = F.when(F.col("dataset").isin(built_datasets), "built").otherwise("reused")
    return warehouse.control_totals().select(
        "dataset", action.alias("action"), "row_count", "control_total"
    )


def build_stale_marts(warehouse: Warehouse) -> list[str]:
    """Build missing or stale marts and return the names of the datasets built.

    Each dataset is committed separately with its lineage, so an interruption loses at most one.
    The marts' shared upstream tables are handled the same way. Partial output from an interrupted
    run is removed from a dataset's directory before the dataset is rewritten.
    """
    built_datasets = []
    for dataset in (
        "code_lookup",
        "staged_claims",
        "core_facts",
        "code_totals",
        *LAYERS["marts"],
    ):
        if warehouse.is_current(dataset):
            warehouse.reuse(dataset)
        else:
            warehouse.store.retire_unused(TABLES[dataset])
            warehouse.build(dataset)
            warehouse.store.commit()
            built_datasets.append(dataset)
    return built_datasets
