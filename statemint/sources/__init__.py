"""Sources and sinks: the table folder, decoded workbooks, the paged ledger
export, CSV files and the versioned store the write jobs use."""
