"""Table operators: each takes and returns DataFrames, creates no session and collects no rows."""
