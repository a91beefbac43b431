"""Writers: versioned snapshots, batch-tagged collections, logs and file moves."""
