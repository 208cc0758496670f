"""Sources and sinks: declared-schema table reads, snapshots, JDBC and XML files."""
