"""Catalog views over the current release, so that SQL queries can read published tables by a stable name.

Repointing a view is a metadata-only operation. Each view has a comment that marks it as published by this
library and identifies its files; other objects in the database are never modified.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table

from shelfcast.sources.stored import StoredTable, quoted, sql_string_literal

_COMMENT_PREFIX = "published by shelfcast: "


def point_views(
    spark: SparkSession, database: str, tables: Mapping[str, StoredTable]
) -> None:
    """Create or update the view ``<database>.<name>`` for each table, skipping views that are up to date.

    Views are updated sequentially; rerun to complete an interrupted update. Raises ``ValueError`` before
    updating any view if a name conflicts with a table or view that this library did not publish.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    existing = {
        entry.name: entry
        for entry in spark.catalog.listTables(quoted(database))
        if not entry.isTemporary
    }
    if conflicts := sorted(
        name
        for name in tables
        if name in existing and not _is_published_by_shelfcast(existing[name], "VIEW")
    ):
        raise ValueError(
            f"database {database} already has {conflicts}, which no job published"
        )
    for name, table in tables.items():
        version = _version_hash(table)
        comment = _COMMENT_PREFIX + version
        backing_table = f"{name}__{version}"
        if name not in existing or existing[name].description != comment:
            query = table.query
            if table.needs_declaring:
                table.declare(quoted(database, backing_table), comment)
                query = f"SELECT * FROM {quoted(database, backing_table)}"
            _create_or_alter_view(
                spark, quoted(database, name), query, comment, exists=name in existing
            )
        for entry_name, entry in existing.items():
            if (
                entry_name.rpartition("__")[0] == name
                and entry_name != backing_table
                and _is_published_by_shelfcast(entry, "EXTERNAL")
            ):
                spark.sql(f"DROP TABLE IF EXISTS {quoted(database, entry_name)}")


def _create_or_alter_view(
    spark: SparkSession, view: str, query: str, comment: str, exists: bool
) -> None:
    if exists:
        # Unlike CREATE OR REPLACE, ALTER VIEW keeps the view available throughout the update.
        spark.sql(f"ALTER VIEW {view} AS {query}")
        spark.sql(
            f"ALTER VIEW {view} SET TBLPROPERTIES ('comment' = {sql_string_literal(comment)})"
        )
    else:
        spark.sql(
            f"CREATE VIEW {view} COMMENT {sql_string_literal(comment)} AS {query}"
        )


def _version_hash(table: StoredTable) -> str:
    return hashlib.sha256(f"{table.query} {table.buckets}".encode()).hexdigest()[:16]


def _is_published_by_shelfcast(entry: Table, table_type: str) -> bool:
    return entry.tableType == table_type and (entry.description or "").startswith(
        _COMMENT_PREFIX
    )
