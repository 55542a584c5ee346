"""Models, marts, OLAP reports and dashboard metrics."""
