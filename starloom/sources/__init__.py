"""Sources and sinks: declared source schemas, snapshots of versioned masters, table writers."""
