"""Read the households' spreadsheets and load them into the store."""
