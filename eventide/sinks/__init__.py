"""Writers: message topics, search index, key-value hash, JDBC upsert and catalog tables."""
