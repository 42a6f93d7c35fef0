"""DataFrame operators: staging, dimensions, facts, reports and analytics."""
