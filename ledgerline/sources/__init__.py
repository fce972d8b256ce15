"""Sources and sinks: table readers, workbook discovery, table writers."""

from ledgerline.sources.tables import TABLES, Tables, read_table, table_path, write_table

__all__ = ["TABLES", "Tables", "read_table", "table_path", "write_table"]
