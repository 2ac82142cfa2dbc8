"""Store-wide jobs: initialisation, validation and the daily runs."""
