"""Reading tables, exports, snapshots and database tables."""
