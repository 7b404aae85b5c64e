"""Writers of staged, merged and statistics tables, exports and file-system steps."""
