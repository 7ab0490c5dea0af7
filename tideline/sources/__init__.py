"""Sources: Parquet tables, tracking lines, landing folders and call-centre exports."""
