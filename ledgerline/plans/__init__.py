"""Query plans: curated tables, marts, facts, reports, jobs."""
