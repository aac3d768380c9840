"""DataFrame -> DataFrame operators, grouped by the table family they build."""
