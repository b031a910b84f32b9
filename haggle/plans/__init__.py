"""ETL jobs run by a scheduler. Each documents its behavior on rerun or restart."""
