"""Table-level jobs: each takes and returns DataFrames (loans, cleaning,
statistics, inventory, overdue, members, renewals, revenue, slots, lookups,
and the blocked ordered helpers they share)."""
