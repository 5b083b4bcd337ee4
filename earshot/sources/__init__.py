"""Table schemas and readers, payload parsing and the versioned table store."""
