"""Reports on the raw sources and derived tables. All reports take and return DataFrames."""
