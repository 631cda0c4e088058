"""Writers: catalog tables, CSV exports and JDBC staging."""
