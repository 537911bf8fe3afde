"""Writers for result tables, Kafka, JDBC, per-task connections, key-value stores and search indexes."""
