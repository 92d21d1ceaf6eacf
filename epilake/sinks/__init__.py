"""Writers: lake tables (overwrite, schema modes, create-if-absent, upsert,
export) and the warehouse catalog tables."""
