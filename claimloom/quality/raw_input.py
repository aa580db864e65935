"""Audits of the raw input as delivered, before it is cleaned in staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.numbers import parse_decimal, total
from claimloom.functions.text import is_blank
from claimloom.operators.joins import union_all
from claimloom.plans.diagnoses import diagnosis_count, with_allocated_cost
from claimloom.plans.model import ClaimsModel
from claimloom.sources.deliveries import FILE_KEY, expected_names, file_headers
from claimloom.sources.schemas import DELIVERED_TABLES, FACILITY_TYPES, RAW_COLUMNS
from claimloom.sources.tables import create_local_dataframe, read_table


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: classify each delivered file's columns as expected, unknown or missing.

    Header spelling and order vary by sender, so columns are compared by their normalised names.
    Loading fills missing columns with null and drops unknown ones; this report surfaces both.
    """
    headers = file_headers(read_table(spark, data_dir, "claim_file_lines"))
    columns = headers.withColumn("expected", expected_names()).withColumn(
        "column_name", F.explode(F.array_union("names", "expected"))
    )
    position = F.nullif(F.array_position("names", F.col("column_name")), F.lit(0)).cast(
        "int"
    )
    status = (
        F.when(position.isNull(), "missing")
        .when(F.array_contains("expected", F.col("column_name")), "expected")
        .otherwise("unknown")
    )
    return columns.select(
        *FILE_KEY,
        "column_name",
        status.alias("status"),
        position.alias("cell_position"),
        F.get("cells", position - 1).alias("raw_cell"),
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw enrolment and claim column: nulls, blanks, distinct values and top value.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    columns = [
        (table, name) for table in DELIVERED_TABLES for name in RAW_COLUMNS[table]
    ]

    def unpivot_table(table: str) -> DataFrame:
        first_column_no = columns.index((table, RAW_COLUMNS[table][0]))
        values = F.posexplode(F.array(*RAW_COLUMNS[table])).alias("offset", "value")
        exploded = read_table(spark, data_dir, table).select(values)
        return exploded.select(
            "value", (F.col("offset") + first_column_no).alias("column_no")
        )

    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(F.when(~is_blank(value), F.struct(-count, value, count)))
    profiles = (
        union_all(map(unpivot_table, DELIVERED_TABLES))
        .groupBy("value", "column_no")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(F.when(value.isNull(), count)).alias("null_rows"),
            F.sum(F.when(F.trim(value) == "", count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_value_rows"),
        )
    )
    column_lookup = create_local_dataframe(
        spark,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    count_columns = [
        "total_rows",
        "null_rows",
        "blank_rows",
        "distinct_values",
        "top_value_rows",
    ]
    return (
        column_lookup.join(profiles, "column_no", "left")
        .fillna(0, count_columns)
        .drop("column_no")
    )


def payment_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw payments to allocated cost for each facility claim type.

    Staging drops duplicates, superseded versions and other segments; allocation then excludes
    claims without a diagnosis. The residual comes from rounding and claims that share a key.
    """
    model = ClaimsModel.read(spark, data_dir)
    payment = F.col("claim_payment_amount")
    raw = model.raw_claims.select(
        "claim_type",
        F.lit(True).alias("is_raw"),
        parse_decimal("clm_pmt_amt").alias("raw_payment"),
    )
    staged = with_allocated_cost(
        model.staged_claims.withColumn("diagnoses", diagnosis_count())
    ).select("claim_type", payment, "diagnoses", "allocated_claim_cost")
    claim_types = create_local_dataframe(
        spark, [(name,) for name in FACILITY_TYPES], "claim_type string"
    )
    combined = union_all([raw, staged, claim_types], fill=True)

    raw_amount = total("raw_payment")
    staged_amount = total(payment)
    is_uncoded = F.col("diagnoses") == 0
    uncoded_amount = total(F.when(is_uncoded, payment))
    allocated_amount = total(F.col("allocated_claim_cost") * F.col("diagnoses"))
    return (
        combined.filter(F.col("claim_type").isin(*FACILITY_TYPES))
        .groupBy("claim_type")
        .agg(
            F.count("is_raw").alias("raw_rows"),
            raw_amount.alias("raw_amount"),
            F.count("diagnoses").alias("staged_claims"),
            staged_amount.alias("staged_amount"),
            (raw_amount - staged_amount).alias("dropped_amount"),
            F.count_if(is_uncoded).alias("uncoded_claims"),
            uncoded_amount.alias("uncoded_amount"),
            allocated_amount.alias("allocated_amount"),
            (staged_amount - uncoded_amount - allocated_amount).alias(
                "residual_amount"
            ),
        )
    )
