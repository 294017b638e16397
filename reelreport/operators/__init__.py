"""DataFrame transformations used to build the report, independent of table storage."""
