"""News-article lake, warehouse and analytics jobs for Apache Spark."""
