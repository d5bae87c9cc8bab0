"""Reading and writing: topic archives and live topics, the schema registry, JDBC tables, document collections, table sinks, generated tables."""
