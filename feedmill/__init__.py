"""Turn JSON feeds into validated analytics tables with Apache Spark."""
