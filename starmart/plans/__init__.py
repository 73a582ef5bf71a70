"""Jobs: each function builds one Spark plan over warehouse tables and feeds."""
