"""Data sources and sinks: declared schemas, table directories, published tables, exports and the ERP database."""
