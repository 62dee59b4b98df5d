"""An incremental dimensional warehouse for a food-delivery business, built on Spark."""
