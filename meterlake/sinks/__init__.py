"""Writers: the partitioned lake, mart tables, CSV exports and typed serving tables."""
