"""DataFrame -> DataFrame operators: cleaning rules, marts, reports, checks and analytics."""
