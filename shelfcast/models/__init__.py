"""Machine learning models, trained and applied with Spark MLlib."""
