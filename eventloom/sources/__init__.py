"""Reading and writing topic tables (Parquet dumps or Kafka)."""
