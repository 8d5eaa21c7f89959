"""Writers for year-partitioned datasets, the warehouse table and state that must survive an interrupted run."""
