"""Machine learning on Spark ML: feature preparation, tuning, clustering, and algorithms that Spark ML lacks."""
