"""Health-insurance claims analytics on Spark: risk scores, cost by condition and coding gaps."""
