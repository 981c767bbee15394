"""seasonlens: customer lifecycle analytics on Spark."""
