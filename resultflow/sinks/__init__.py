"""Writers: the Parquet star-schema store, CSV exports and JDBC tables."""
