"""Writers: versioned full refresh, append, keyed merge, CSV export, JDBC."""
