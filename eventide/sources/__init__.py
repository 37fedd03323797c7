"""Readers with declared schemas: stored tables, topic records, text files, JDBC and catalog."""
