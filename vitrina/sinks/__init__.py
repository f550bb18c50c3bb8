"""Writers: partitioned tables, per-key CSV and workbook reports, JDBC and
caller-supplied senders."""
