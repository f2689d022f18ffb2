"""Statistical models of delivery and wear. Feature engineering and model fitting run on Spark."""
