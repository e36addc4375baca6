"""Build Bronze, Silver and Gold tables from paginated JSON APIs with Apache Spark."""
