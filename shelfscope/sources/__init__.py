"""Table schemas, scans, ingestion jobs and the database reader."""

from shelfscope.sources.schemas import SCHEMAS, SchemaMismatch, check_schema
from shelfscope.sources.tables import Tables, scan_table

__all__ = ["SCHEMAS", "SchemaMismatch", "check_schema", "Tables", "scan_table"]
