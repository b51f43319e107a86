"""I/O for landing files, Parquet directories, the catalog and scratch space."""
