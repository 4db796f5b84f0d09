"""Sources of logs and stored metrics: Kafka topics, folders and archived tables."""
