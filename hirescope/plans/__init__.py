"""Jobs over whole tables: the warehouse load, analytics, dashboard measures and reports."""
