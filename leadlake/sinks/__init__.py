"""Writers: versioned snapshots, Bronze CSV runs, hourly JSON landing, JDBC tables, delivery."""
