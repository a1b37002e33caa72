"""Table loading, landed-file parsing with quarantine, and CSV writers."""
