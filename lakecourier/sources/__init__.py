"""Sources and sinks: storage, folder listings, tar files, Parquet tables and HTTP."""
