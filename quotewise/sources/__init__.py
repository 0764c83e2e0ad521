"""Sources: stored tables, topic folders and streams, endpoints, JDBC."""
