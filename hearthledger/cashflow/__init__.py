"""Reports and models built on household ledgers."""
