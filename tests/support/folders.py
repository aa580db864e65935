"""Read and write Parquet input tables as Python rows, and query them with DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.sources.schemas import RAW_COLUMNS, get_table_schema
from claimloom.sql_definitions import prepend_ctes

Rows = list[dict]
Tables = dict[str, Rows]

INPUT_TABLES = (*RAW_COLUMNS, "code_file_lines", "claim_file_lines")


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Append one Parquet file to each input table. Omitted tables get no rows; omitted columns are null."""
    for name in INPUT_TABLES:
        table_path = data_dir / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(get_table_schema(name))
        )
        pq.write_table(
            arrow_table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        )
    return str(data_dir)


def read_tables(data_dir: str) -> Tables:
    """Read all input tables from a directory."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }


def sql(data_dir: str, query: str) -> Rows:
    """Run a query in DuckDB over a directory's tables and the library's SQL definitions."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        result = connection.execute(prepend_ctes(query))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]
