"""Models trained on claims. Spark scans the data; model parameters are held on the driver."""
