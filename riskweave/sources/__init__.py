"""Reading and writing tables: Parquet inputs, CSV, versioned tables, model store."""
