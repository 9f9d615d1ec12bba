"""Supply-chain analytics on Spark: feed cleaning, restocking and insight reports."""
