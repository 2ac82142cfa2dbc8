"""Market-level analysis comparing each economy's stock index with its GDP."""
