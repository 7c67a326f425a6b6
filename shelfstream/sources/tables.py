"""Read tables from a library's warehouse, a directory that stores each table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from shelfstream import schemas

_LINES_SCHEMA = "file_name string, line_no bigint, line string"

TABLE_SCHEMAS = {
    "catalogue": f"row_seq bigint, {schemas.RAW_CATALOGUE_SCHEMA}",
    "catalogue_lines": _LINES_SCHEMA,
    "opening_stock": schemas.STOCK_SCHEMA,
    "stock_files": "file_name string, content string",
    "movements": schemas.MOVEMENTS_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "submissions": schemas.SUBMISSIONS_SCHEMA,
    "desk_requests": schemas.DESK_REQUESTS_SCHEMA,
    "text_lines": _LINES_SCHEMA,
    "documents": f"doc_id bigint, {schemas.DOCUMENTS_SCHEMA}",
    "terminal_movements": schemas.MOVEMENTS_SCHEMA,
}


def get_table_path(warehouse_dir: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return f"{warehouse_dir}/{name}.parquet"


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a warehouse table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(warehouse_dir, name)
    )
