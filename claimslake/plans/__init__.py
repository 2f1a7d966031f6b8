"""Query plans: silver cleaning, gold facts, reports, insights, profiling and refreshes."""
