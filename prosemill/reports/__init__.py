"""Read-only corpus reports: retained and dropped records, failures and cost per stage."""
