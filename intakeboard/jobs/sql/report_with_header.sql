SELECT * FROM {report_header at 2024-01-31 15:30}
